"""Toxic-text scores from compression distance.

Two zstandard dictionaries are learned: one from ordinary text, and one from the
words that set toxic text apart. A window of text is compressed twice, with the
ordinary dictionary alone and with the toxic one added to it. Ordinary text
comes out as long either way; toxic text gets shorter with the second. The
savings of all of a text's windows give its score, through a threshold fitted
on labelled texts that the dictionaries have not seen.
"""
from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.frames import utf8

WINDOW = 128
LEVEL = 6
ORDINARY_DICT_BYTES = 32 << 10
TOXIC_DICT_BYTES = 8 << 10
MIN_EVIDENCE = 6
ENOUGH_WORDS = 5
CLEAR = 3
PUNCTUATION = bytes.maketrans(b".,;:!?\"()#$%&*", b" " * 14)
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, and the logistic weights of ``features`` with the constant last."""
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def normalise(text: bytes) -> bytes:
    """Lower-case A-Z and put single spaces for punctuation and white space, so that layout has no part in lengths."""
    return b" ".join(text.translate(PUNCTUATION).lower().split())


def windows(text: bytes) -> list[bytes]:
    """Consecutive windows of about ``WINDOW`` bytes, cut at spaces where there are any."""
    out, start = [], 0
    while len(text) - start > WINDOW:
        cut = text.rfind(b" ", start + WINDOW // 2, start + WINDOW)
        cut = start + WINDOW if cut < 0 else cut
        out.append(text[start:cut])
        start = cut
    out.append(text[start:])
    return out


def _compressor(content: bytes) -> Callable[[bytes], bytes]:
    options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not content:
        return zstandard.ZstdCompressor(level=LEVEL, **options).compress
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, **options).compress


def saver(ordinary: bytes, toxic: bytes) -> Callable[[bytes], np.ndarray]:
    """A function from a text to the bytes that the toxic dictionary saves in each of its windows."""
    # Of equal length, so that places in the ordinary part cost the same in both.
    plain, both = _compressor(b"\0" * len(toxic) + ordinary), _compressor(toxic + ordinary)
    return lambda text: np.array([len(plain(w)) - len(both(w)) for w in windows(normalise(text))], float)


def features(savings: np.ndarray) -> tuple[float, ...]:
    """Largest saving, mean saving, share of windows with a clear saving, the two largest together, all clear ones."""
    top, clear = np.sort(np.minimum(savings, 12))[::-1], savings >= CLEAR
    return (float(top[0]), float(np.clip(savings, -2, 8).mean()), float(clear.mean()), float(top[:2].sum()),
            float(np.log1p(savings[clear].sum())))


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def telling_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words that far more of the toxic texts hold than of the ordinary ones, the most telling first.

    A toxic text speaks for no more words once it has ``ENOUGH_WORDS``; otherwise all the words of a
    text that was copied many times would look telling.
    """
    holders: dict[bytes, list[int]] = defaultdict(list)
    for i, text in enumerate(toxic):
        for word in set(text.split()):
            holders[word].append(i)
    in_ordinary = Counter(w for t in ordinary for w in set(t.split()) if w in holders)

    def evidence(word: bytes, n: int) -> float:
        expected = (n + in_ordinary[word]) * len(toxic) / (len(toxic) + len(ordinary))
        return n * np.log(n / expected) if n * len(ordinary) > 10 * in_ordinary[word] * len(toxic) else 0.0

    found, spoken = [], np.zeros(len(toxic), int)
    for word in sorted(holders, key=lambda w: (-evidence(w, len(holders[w])), w)):
        if evidence(word, len(holders[word])) < MIN_EVIDENCE:
            break
        silent = int((spoken[holders[word]] < ENOUGH_WORDS).sum())
        if silent and evidence(word, silent) >= MIN_EVIDENCE:
            found.append(word)
            spoken[holders[word]] += 1
    return found


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the constant comes last."""
    x = np.c_[x, np.ones(len(x))]
    w, ridge = np.zeros(x.shape[1]), np.diag([0.1] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(toxic: list[bytes], ordinary: list[bytes]) -> ToxicityModel:
    """Fit the dictionaries on half of the texts and the threshold on the other half.

    Without a toxic or an ordinary text there is nothing to tell apart: every text then scores near 0.
    """
    toxic, ordinary = [normalise(t) for t in toxic], [normalise(t) for t in ordinary]
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", (0.0, 0.0, 0.0, 0.0, 0.0, -9.0))
    seen_t, held_t = [t for i, t in enumerate(toxic) if i % 4], toxic[::4]
    seen_o, held_o = [t for i, t in enumerate(ordinary) if i % 4], ordinary[::4]
    telling = telling_words(seen_t, seen_o)
    ordinary_dict = _dictionary([t[i:i + 512] for t in seen_o for i in range(0, len(t), 512)], ORDINARY_DICT_BYTES)
    # The most telling words come last, as zstandard finds the end of a dictionary soonest.
    toxic_dict = b" ".join([b"", *(telling[::-1] or seen_t), b""])[-TOXIC_DICT_BYTES:]
    savings = saver(ordinary_dict, toxic_dict)
    x = np.array([features(savings(t)) for t in [*held_t, *held_o]])
    y = np.r_[np.ones(len(held_t)), np.zeros(len(held_o))]
    w = _logistic(x, y)
    # Move the cut that separates the labels best to THRESHOLD.
    logits = x @ w[:-1] + w[-1]
    cuts = np.unique(logits)
    cuts = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts
    order = np.sort(logits[y == 1]), np.sort(logits)
    hits, taken = len(order[0]) - np.searchsorted(order[0], cuts), len(order[1]) - np.searchsorted(order[1], cuts)
    best = cuts[np.argmax(2 * hits / (taken + len(order[0])))]
    w[-1] += np.log(THRESHOLD / (1 - THRESHOLD)) - best
    return ToxicityModel(ordinary_dict, toxic_dict, tuple(map(float, w)))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 3000, max_bytes: int = 20_000) -> ToxicityModel:
    """Train on labelled documents: ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    At most ``per_label`` documents of each label take part, chosen by a hash of
    their id, and none longer than ``max_bytes``; this bounds what reaches the driver to
    2 x ``per_label`` x ``max_bytes`` bytes. Rows without an id, label or text take no part.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.col("doc_id").cast("long"))
    sample = (known.where("toxic = 1").orderBy(order).limit(per_label)
              .union(known.where("toxic <> 1").orderBy(order).limit(per_label)))
    rows = (docs.select("doc_id", utf8("text").alias("text")).join(F.broadcast(sample), "doc_id")
            .where(F.length("text").between(1, max_bytes)).select("doc_id", "toxic", "text")
            .dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id"))
    return train([bytes(t) for t in rows.text[rows.toxic == 1]], [bytes(t) for t in rows.text[rows.toxic != 1]])


def score(model: ToxicityModel, text: str | Column) -> Column:
    """The toxicity of whole texts, 0 to 1; ``THRESHOLD`` and more counts as toxic. A missing text is empty."""
    @F.pandas_udf("double")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        savings, weights = saver(model.ordinary, model.toxic), np.array(model.weights)
        for batch in texts:
            x = np.array([features(savings(t)) for t in batch]).reshape(len(batch), len(weights) - 1)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -700, 700))))

    return compute(utf8(text))
