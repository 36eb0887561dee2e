"""Find credentials in whole texts and take them out.

Patterns find assignments, access key ids and long hexadecimal strings; these always count.  All
other long strings of letters and digits are candidates that a trained network judges from their
characters and surroundings.
"""

from __future__ import annotations

import hashlib
import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.secret_network import SecretNetwork, invented_findings, train_network, windows
from tidewater.llm.texts import column_from_text, per_text, prepare_session
from tidewater.sources.tables import read_table

#: Kinds of findings in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")

Span = tuple[int, int, int]  # start, kind, end


def stated_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost and without overlap within each kind."""
    return sorted([*((m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8),
                   *((m.start(), 1, m.end()) for m in ACCESS.finditer(text)),
                   *((m.start(), 2, m.end()) for m in HEX.finditer(text))])


def other_candidates(text: str, stated: list[Span]) -> list[tuple[int, int]]:
    """Long strings of letters and digits that no stated span touches.  Both come in order of their starts."""
    found, passed, reach = [], 0, 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while passed < len(stated) and stated[passed][0] < end:
            reach = max(reach, stated[passed][2])
            passed += 1
        if reach <= start and MIXED.match(match[0]):
            found.append((start, end))
    return found


def find_secrets(texts: list[str], net: SecretNetwork) -> list[tuple[list[Span], list[Span], list[float]]]:
    """For each text the stated spans, the learned ones, and the probability of each stated span."""
    stated = [stated_spans(t) for t in texts]
    asked = [(i, start, end, 1) for i, text in enumerate(texts) for start, end in other_candidates(text, stated[i])]
    asked += [(i, start, end, 0) for i, spans in enumerate(stated) for start, _, end in spans]
    pieces = [windows(texts[i], start, end) for i, start, end, _ in asked]
    sizes = np.cumsum([0, *map(len, pieces)])[:-1]
    likely = (np.maximum.reduceat(net.probabilities([w for p in pieces for w in p]), sizes)
              if pieces else np.zeros(0))
    found = [(spans, [], []) for spans in stated]
    for (i, start, end, new), p in zip(asked, likely, strict=True):
        if not new:
            found[i][2].append(float(p))
        elif p >= net.threshold:
            found[i][1].append((start, 3, end))
    return found


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def learn_secrets(docs: DataFrame, rows: int = 2000, findings: int = 3000, id_column: str = "doc_id",
                  text_column: str = "text") -> SecretNetwork:
    """Train the network on labelled findings.

    Half are findings among about ``rows`` documents drawn by a hash: what the patterns state is a
    secret.  The others, ``findings`` in number, are made up from the documents' words.  Both bounds
    hold for any corpus; the learned network then judges every candidate in it.
    """
    prepare_session(docs.sparkSession)
    total = docs.count()
    share = min(1.0, rows / max(1, total))
    draw = F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < int(share * (1 << 30))

    def read(batches):
        for batch in batches:
            texts = batch["text"].tolist()
            spans = [[windows(t, a, b)[0] for a, _, b in stated_spans(t)[:20]] for t in texts]
            words = [sorted(set(t.split()), key=lambda w: crc32(w.encode()))[:60] for t in texts]
            yield pd.DataFrame({"words": words, "secrets": spans})

    seen = (docs.where(draw & F.col(text_column).isNotNull()).select(F.col(text_column).alias("text"))
            .mapInPandas(read, "words array<string>, secrets array<string>").toPandas())
    words = sorted({w for row in seen["words"] for w in row if w.isascii() and w.isalpha()})
    texts, labels = invented_findings(words, findings)
    stated = sorted({w for row in seen["secrets"] for w in row})[:findings]
    return train_network(texts + stated, np.append(labels, np.ones(len(stated), np.float32)))


def scan_secrets(docs: DataFrame, net: SecretNetwork, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """What each whole text holds: findings by kind, where they are, and how sure the network is.

    Positions are code points, ends exclusive.  ``base_sha256`` is the checksum of the list of the
    patterns' findings, ``spans`` the list of all.  A null text counts as empty: no findings.  Repeated
    rows are scanned each time.
    """
    def make():
        def scan(texts):
            found = find_secrets(texts, net)
            kinds = [[kind for _, kind, _ in stated] for stated, _, _ in found]
            return {**{f"n_{name}": [k.count(i) for k in kinds] for i, name in enumerate(KINDS[:3])},
                    "base_sha256": [hashlib.sha256(listed(stated).encode()).hexdigest() for stated, _, _ in found],
                    "spans": [listed(stated + learned) for stated, learned, _ in found],
                    "n_learned": [len(learned) for _, learned, _ in found],
                    "least_likely": [min(p, default=None) for _, _, p in found]}

        return scan

    return per_text(docs, make, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
                    "n_learned long, least_likely double", id_column, text_column)


def mask_secrets(docs: DataFrame, net: SecretNetwork, text_column: str = "text",
                 mask: str = "[secret]") -> DataFrame:
    """The documents with every finding in their texts replaced by ``mask``; null texts stay null."""
    prepare_session(docs.sparkSession)

    def hide(texts):
        return {"text": [masked_text(text, stated + learned, mask)
                         for text, (stated, learned, _) in zip(texts, find_secrets(texts, net), strict=True)]}

    masked = column_from_text(lambda: hide, "text string")(F.col(text_column))["text"]
    return docs.withColumn(text_column, F.when(F.col(text_column).isNotNull(), masked))


def masked_text(text: str, spans: list[Span], mask: str) -> str:
    """The text with ``mask`` in place of each span; spans that overlap share one."""
    parts, at = [], 0
    for start, _, end in sorted(spans):
        if end > at:
            parts += [text[at:start], mask] if start >= at else []
            at = end
    return "".join([*parts, text[at:]]) if parts else text


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in the documents, to be masked before training or reported to their owners."""
    docs = read_table(spark, tables, "documents")
    return scan_secrets(docs, learn_secrets(docs))
