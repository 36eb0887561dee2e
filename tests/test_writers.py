"""The jobs that store tables write new folders and can be read back whole."""

import pytest

from tidewater import session
from tidewater.plans import clinic, trials, workforce


def test_write_clean_trials(spark, root, tmp_path):
    paths = trials.write_clean_trials(spark, root, str(tmp_path / "trials"))
    assert spark.read.parquet(paths["studies"]).count() == trials.clean_trials(spark, root).count()
    assert spark.read.parquet(paths["rejects"]).count() == trials.trial_line_rejects(spark, root).count()
    with pytest.raises(Exception):
        trials.write_clean_trials(spark, root, str(tmp_path / "trials"))  # never overwrites


def test_write_address_dimension(spark, root, tmp_path):
    paths = clinic.write_address_dimension(spark, root, str(tmp_path / "addr"))
    addresses = spark.read.parquet(paths["addresses"])
    patients = spark.read.parquet(paths["patients"])
    contacts = spark.read.parquet(paths["emergency_contacts"])
    n = spark.read.parquet(f"{root}/patients.parquet").count()
    assert patients.count() == n and contacts.count() == n
    assert patients.join(addresses, "address_id", "left_anti").count() == 0
    assert addresses.agg({"n_uses": "sum"}).first()[0] == 2 * n


def test_workforce_writers(spark, root, tmp_path):
    merged = workforce.write_merged_workers(spark, root, str(tmp_path / "merged"))
    assert spark.read.parquet(merged).count() == workforce.merge_snapshots(spark, root).count()
    clean = workforce.write_clean_workforce(spark, root, str(tmp_path / "clean"))
    assert spark.read.parquet(clean).count() > 0


def test_append_daily_links(spark, root, tmp_path):
    table = str(tmp_path / "links")
    clinic.append_daily_links(spark, root, table)
    clinic.append_daily_links(spark, root, table, as_of="2024-06-16")
    want = clinic.link_daily_records(spark, root).count() + clinic.link_daily_records(
        spark, root, "2024-06-16").count()
    assert spark.read.parquet(table).count() == want


def test_a_process_removes_only_its_own_intermediates(spark, monkeypatch):
    kept = session.stable(spark.range(3))
    monkeypatch.setattr(session, "_INTERMEDIATES", [])
    gone = session.stable(spark.range(5))
    assert session.remove_intermediates(spark) == 1 and session.remove_intermediates(spark) == 0
    assert kept.count() == 3
    with pytest.raises(Exception):
        gone.count()
