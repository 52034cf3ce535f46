"""Language of texts by error-correcting output codes.

Every language has a codeword of signs.  One linear classifier over character
n-grams predicts each sign, and the language whose codeword costs least under the
predictions is chosen, so a few wrong signs do no harm.  Where two codewords cost
nearly the same, the text is flagged as ambiguous.

The classifiers always favour some language.  Whether a text is in any of them is
judged by how unlikely its n-grams are in each language, under a limit that nearly
all labelled texts keep when they are left out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import ROWS
from tessera.llm.samples import about_each

BUCKETS = 4096
#: Signs by which any two codewords differ at least, so that two wrong ones still do no harm, and their least length.
APART, LEAST_BITS = 5, 15
#: Texts that the classifiers are fitted on, at most (about).
TRAINING_TEXTS = 4000
#: Texts of each language that are learnt in any case (about; all, if there are fewer).
LEAST_TEXTS = 100
EPOCHS = 30
#: Least probability of the chosen language over the runner-up.
LEAST_MARGIN = 0.1
#: Letters, and all bytes of other than ASCII characters, stay; the rest separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
#: Weight of an n-gram that a language has not shown, in texts.
UNSEEN = 0.001
#: Share of a language's own texts that its limit is set on, and what is allowed beyond it, in nats.
OWN_SHARE, SLACK = 0.995, 0.2
#: Short texts may exceed the limit by so many standard errors and by so many n-grams never seen,
#: as a name or a word cut off brings them.
ERRORS, STRANGE = 3, 3
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def words(text: str) -> bytes:
    """The words of ``text`` in lower case, with one space around each."""
    return b" " + b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()) + b" "


def ngram_profile(written: bytes) -> np.ndarray:
    """Square roots of the hashed frequencies of the pairs and triples of bytes."""
    raw = np.frombuffer(written, np.uint8).astype(np.uint32)
    pairs = raw[:-1] * np.uint32(257) + raw[1:]
    triples = pairs[:-1] * np.uint32(263) + raw[2:] + np.uint32(1 << 20)
    counts = np.bincount(np.concatenate([pairs, triples]) * np.uint32(2654435761) >> np.uint32(20), minlength=BUCKETS)
    profile = np.sqrt(counts, dtype=np.float32)
    return profile / np.linalg.norm(profile)


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """A row of signs for each language; any two differ in at least ``APART`` signs.

    Of many random codes, that whose rows are furthest apart is taken.  Codes grow longer
    with the number of languages until one is good enough.
    """
    rng, bits = np.random.default_rng(seed), LEAST_BITS
    while True:
        best, apart = None, -1
        for _ in range(200):
            code = rng.choice([-1, 1], (languages, bits))
            distance = ((bits - code @ code.T) // 2 + bits * np.eye(languages, dtype=int)).min(initial=bits)
            if distance > apart:
                best, apart = code, distance
        if apart >= APART:
            return best
        bits += 2


@dataclass
class LanguageCodes:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    surprise: np.ndarray
    spread: np.ndarray
    limit: np.ndarray

    def probabilities(self, profiles: np.ndarray) -> np.ndarray:
        """Share of each language, from the logistic loss of its codeword."""
        signs = profiles @ self.weights + self.bias
        loss = np.logaddexp(0, -signs[:, None, :] * self.code[None]).sum(axis=2)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return share / share.sum(axis=1, keepdims=True)

    def familiar(self, profiles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether texts of ``sizes`` bytes are no more surprising than those of some language."""
        allowed = self.limit + leeway(sizes[:, None], self.spread, self.surprise.max(axis=1))
        return (profiles ** 2 @ self.surprise.T <= allowed).any(axis=1)


def leeway(sizes: np.ndarray, spread: np.ndarray | float, most: np.ndarray | float) -> np.ndarray:
    """Nats by which texts of ``sizes`` bytes, with two n-grams a byte, may exceed a language's limit."""
    return ERRORS * spread / np.sqrt(sizes) + STRANGE * most / (2 * sizes)


def surprises(profiles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Of one language: nats by n-gram, their standard deviation, and the limit for long texts.

    Each text is judged by the counts of the others.  A language with few texts gets a
    high limit, as they tell little of one another.
    """
    shares = profiles ** 2
    total = shares.sum(axis=0)
    nats = np.log(len(shares) + BUCKETS * UNSEEN) - np.log(total + UNSEEN)
    spread = np.sqrt(max(0, total @ nats ** 2 / total.sum() - (total @ nats / total.sum()) ** 2))
    own = [np.log(len(shares) - 1 + BUCKETS * UNSEEN) - x @ np.log(np.maximum(total - x, 0) + UNSEEN) / x.sum() for x in shares]
    return nats, spread, np.quantile(own - leeway(sizes, spread, nats.max()), OWN_SHARE) + SLACK


def fit(profiles: np.ndarray, sizes: np.ndarray, names: list[str]) -> LanguageCodes:
    """Logistic regression for each sign, by Adam in small batches, and the limits of each language."""
    languages = sorted(set(names))
    code = codewords(len(languages))
    bits = code.shape[1]
    wanted = code[[languages.index(n) for n in names]] if names else np.zeros((0, bits))
    weights, bias = np.zeros((BUCKETS, bits), np.float32), np.zeros(bits, np.float32)
    m, v, step, rng = np.zeros_like(weights), np.zeros_like(weights), 0, np.random.default_rng(5)
    for _ in range(EPOCHS if names else 0):
        for own in np.array_split(rng.permutation(len(names)), max(1, len(names) // 64)):
            x, y = profiles[own], wanted[own]
            slope = -y / (1 + np.exp(np.clip(y * (x @ weights + bias), -30, 30))) / len(own)
            step, grad = step + 1, x.T @ slope
            m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
            weights -= (0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
            bias -= (0.1 * slope.sum(axis=0)).astype(np.float32)
    own = [np.array(names) == n for n in languages]
    nats, spread, limit = zip(*(surprises(profiles[i], sizes[i]) for i in own)) if own else ([], [], [])
    return LanguageCodes(languages, code, weights, bias, np.array(nats, np.float32), np.array(spread), np.array(limit))


def train_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageCodes:
    """Fit on about ``texts`` rows of (doc_id, text, lang) that have a letter and a language.

    Rare languages are learnt from more than their share, so that none is missed.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array([has_letter(x.as_py()) for x in batch["text"]], pa.bool_()))
            written = [words(x.as_py()) for x in batch["text"]]
            yield pa.record_batch([batch["lang"], pa.array(map(len, written), pa.int64()), pa.array(
                [ngram_profile(x).astype(np.float16).tobytes() for x in written], pa.binary())], ["lang", "size", "profile"])

    known = labelled.where("lang is not null and text is not null").select(
        "doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    rows = about_each(known, texts, "doc_id", "lang", LEAST_TEXTS).select("lang", "text").mapInArrow(
        encode, "lang string, size bigint, profile binary").collect()
    rows.sort()
    profiles = np.frombuffer(b"".join(r["profile"] for r in rows), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return fit(profiles, np.array([r["size"] for r in rows]), [r["lang"] for r in rows])


def text_languages(texts: list[str | None], model: LanguageCodes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Language, score, whether it is ambiguous and whether it is familiar, of each whole text.

    A text that is null or has no letter is ``und``, with score 0, and so is every text
    if no language was learnt.  The language is otherwise the likeliest of the learnt
    ones; a text is familiar if it is in one of them at all.
    """
    names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    unsure, familiar = np.ones(len(texts), bool), np.zeros(len(texts), bool)
    known = [i for i, x in enumerate(texts) if model.languages and has_letter(x or "")]
    if known:
        written = [words(texts[i]) for i in known]
        profiles = np.stack([ngram_profile(x) for x in written])
        share = model.probabilities(profiles)
        order = np.sort(share, axis=1)
        familiar[known] = model.familiar(profiles, np.array([len(x) for x in written]))
        names[known] = np.array(model.languages, object)[share.argmax(axis=1)]
        score[known] = order[:, -1]
        unsure[known] = order[:, -1] - (order[:, -2] if share.shape[1] > 1 else 0) < LEAST_MARGIN
    return names, score, unsure, familiar


def identify_languages(docs: DataFrame, model: LanguageCodes) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous, familiar) of each text, see ``text_languages``."""
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                names, *facts = text_languages(part["text"].to_pylist(), model)
                yield pa.record_batch([part["doc_id"], pa.array(names, pa.string()), *map(pa.array, facts)],
                                      ["doc_id", "lang_pred", "score", "ambiguous", "familiar"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(identify, "doc_id bigint, lang_pred string, score double, ambiguous boolean, familiar boolean")
