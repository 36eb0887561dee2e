"""A small convolutional network over characters that tells secrets from harmless strings.

It reads a candidate with the characters around it.  Filters of five characters slide over the
window, the strongest answer of each filter counts, and their weighted sum is the logit.
"""

from __future__ import annotations

import random
import string
from dataclasses import dataclass

import numpy as np

BEFORE, WIDTH = 24, 80
#: Characters that the network tells apart besides letters, digits and capitals.
MARKS = "\"':=_-+/.@ \n"
CHANNELS = 26 + 1 + len(MARKS) + 2
REACH, FILTERS = 5, 24


def channel_table() -> np.ndarray:
    """Which inputs each ASCII character switches on; row 127 stands for all other characters."""
    table = np.zeros((128, CHANNELS), np.float32)
    for i, letter in enumerate(string.ascii_lowercase):
        table[ord(letter), i] = table[ord(letter.upper()), i] = 1
        table[ord(letter.upper()), -1] = 1
    table[[ord(d) for d in string.digits], 26] = 1
    for i, mark in enumerate(MARKS):
        table[ord(mark), 27 + i] = 1
    table[table.sum(axis=1) == 0, -2] = 1
    return table


def windows(text: str, start: int, end: int) -> list[str]:
    """The candidate with its surroundings, in overlapping windows if it is long."""
    padded = text[max(0, start - BEFORE):end + WIDTH]
    shift = min(start, BEFORE)
    step = WIDTH - BEFORE
    return [padded[i:i + WIDTH] for i in range(0, max(1, shift + end - start - BEFORE), step)]


@dataclass
class SecretNetwork:
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    threshold: float = 0.5
    slope: float = 1.0
    shift: float = 0.0
    precision: float | None = None  # share of secrets among the held-out windows at the threshold or above

    def inputs(self, found: list[str]) -> np.ndarray:
        codes = np.full((len(found), WIDTH), ord(" "), np.uint32)
        for row, window in zip(codes, found, strict=True):
            row[:len(window)] = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        spread = channel_table()[np.minimum(codes, 127)]
        return np.lib.stride_tricks.sliding_window_view(spread, REACH, axis=1).reshape(
            len(found), WIDTH - REACH + 1, CHANNELS * REACH)

    def logits(self, found: list[str]) -> np.ndarray:
        """One logit for each window."""
        out = [(np.maximum(0, (self.inputs(found[i:i + 512]) @ self.filters + self.bias).max(axis=1))
                @ self.weights[:-1] + self.weights[-1]) for i in range(0, len(found), 512)]
        return np.concatenate(out) if out else np.zeros(0)

    def probabilities(self, found: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(found) + self.shift, -30, 30)))


def train_network(texts: list[str], labels: np.ndarray, recall: float = 0.98, rounds: int = 8,
                  seed: int = 5) -> SecretNetwork:
    """Fit the network on labelled windows (1: a secret), then its calibration and threshold.

    A fifth of the windows takes no part in fitting the filters.  On it the logits are scaled to
    probabilities, and the threshold is the highest one that still finds ``recall`` of the secrets.
    """
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(texts))
    judged, fitted = order[:len(order) // 5], order[len(order) // 5:]
    net = SecretNetwork(draw.normal(0, 0.15, (CHANNELS * REACH, FILTERS)).astype(np.float32),
                        np.zeros(FILTERS, np.float32), draw.normal(0, 0.3, FILTERS + 1).astype(np.float32))
    parts = [net.filters, net.bias, net.weights]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(rounds):
        fitted = draw.permutation(fitted)
        for at in range(0, len(fitted), 64):
            batch = fitted[at:at + 64]
            seen = net.inputs([texts[i] for i in batch])
            answers = seen @ net.filters + net.bias
            where = answers.argmax(axis=1)
            best = np.take_along_axis(answers, where[:, None], 1)[:, 0]
            pooled = np.maximum(0, best)
            error = (1 / (1 + np.exp(-np.clip(pooled @ net.weights[:-1] + net.weights[-1], -30, 30)))
                     - labels[batch]) / len(batch)
            back = error[:, None] * net.weights[:-1] * (best > 0)
            strongest = seen[np.arange(len(batch))[:, None], where]  # batch, filter, input
            slopes = [np.einsum("bf,bfi->if", back, strongest), back.sum(axis=0),
                      np.append(pooled.T @ error, error.sum())]
            step += 1
            for part, slope, mean, square in zip(parts, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                part -= 0.004 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    logits, truth = net.logits([texts[i] for i in judged]), labels[judged]
    for _ in range(200):  # logistic scaling, held near the raw logits by a weak prior
        p = 1 / (1 + np.exp(-np.clip(net.slope * logits + net.shift, -30, 30)))
        net.slope -= 0.1 * float(np.mean((p - truth) * logits) + 0.01 * (net.slope - 1))
        net.shift -= 0.1 * float(np.mean(p - truth) + 0.01 * net.shift)
    chances = net.probabilities([texts[i] for i in judged])
    secrets = np.sort(chances[truth == 1])
    if len(secrets):
        net.threshold = float(secrets[int((1 - recall) * len(secrets))])
        net.precision = float(truth[chances >= net.threshold].mean())
    return net


def invented_findings(words: list[str], size: int, seed: int = 3) -> tuple[list[str], np.ndarray]:
    """Labelled windows made up for training: key-like strings and harmless ones among ``words``.

    Secrets are random strings in the shapes of public key formats; harmless are words joined by
    marks, numbers, versions, paths and dates.
    """
    draw = random.Random(seed)
    words = [w for w in words if w] or ["text"]
    mixed, small = string.ascii_letters + string.digits, string.ascii_lowercase + string.digits
    shapes = [("", "0123456789abcdef", 32, 64), ("", mixed, 20, 48), ("", mixed + "+/", 32, 64),
              ("AKIA", string.ascii_uppercase + string.digits, 16, 16), ("ghp_", mixed, 36, 36),
              ("sk_live_", mixed, 24, 32), ("xoxb-", small, 24, 40), ("eyJ", mixed + "_-.", 40, 90)]
    leads = ['token = "', "password: ", 'api_key="', "secret=", "Authorization: Bearer ", "key ", "", ""]

    def secret() -> str:
        start, letters, least, most = draw.choice(shapes)
        return draw.choice(leads), start + "".join(draw.choices(letters, k=draw.randint(least, most)))

    def harmless() -> tuple[str, str]:
        kind = draw.randrange(5)
        if kind == 0:
            return "", draw.choice("-_./").join(draw.choices(words, k=draw.randint(3, 6))) + str(draw.randint(1, 99))
        if kind == 1:
            return "", "".join(draw.choices(words, k=4)) + str(draw.randint(1, 2030))
        if kind == 2:
            return "", "".join(draw.choices(string.digits, k=draw.randint(16, 30))) + draw.choice(["", "th", "x"])
        if kind == 3:
            return "/", "/".join([*draw.choices(words, k=3), f"20{draw.randint(10, 30)}", draw.choice(words)])
        return "", draw.choice("=-_.a1") * draw.randint(16, 60)

    found, labels = [], []
    for i in range(size):
        lead, value = secret() if i % 2 else harmless()
        before = " ".join(draw.choices(words, k=6)) + " " + lead
        after = draw.choice(['" ', " ", "\n"]) + " ".join(draw.choices(words, k=12))
        found.append(windows(before + value + after, len(before), len(before) + len(value))[0])
        labels.append(i % 2)
    return found, np.array(labels, np.float32)
