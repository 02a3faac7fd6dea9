"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel compares two short strings by the letter subsequences they share,
gaps allowed at a discount, so an insult with letters inserted, left out or
spaced apart stays close to its plain form. Landmark strings taken from the
labelled texts (the Nyström method) turn the kernel into ordinary features
for a linear support vector machine.

A text is as toxic as its most toxic stretch, and that is also how the
machine is trained: each labelled text enters with the stretch that the
machine of the previous pass finds worst.

Scoring needs no landmark: the kernel is a dot product of subsequence
weights, so the fitted machine folds into one table with a number per
subsequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.batches import pieces, with_columns

# A subsequence has four letters out of at most SPAN; each letter skipped costs the factor DECAY.
SPAN, DECAY = 6, 0.7
OFFSETS = [(0, *inner, last) for last in range(3, SPAN) for inner in combinations(range(1, last), 2)]
TABLE_SIZE = 1 << 20
# Longer strings are cut into overlapping ones of this many letters.
STRETCH = 32
SPACED_LETTERS = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")
LANDMARKS = 256
PASSES = 5
EDGE, PADDING = "{", "\0" * SPAN
# Strings whose subsequences are held at once: each letter stands in ten of them, so they take far more room than the text.
AT_ONCE = 2000


def stretches(text: str | None) -> list[str]:
    """The lower-cased strings a text is judged by: what stands between white space.

    Letters spaced out one by one are joined first, anything but letters is
    dropped from a string, and an overlong string is cut into overlapping
    parts that cover all of it.
    """
    joined = SPACED_LETTERS.sub(lambda m: m[0].replace(" ", ""), (text or "").lower())
    parts = []
    for part in joined.split():
        if not part.isalpha():
            part = "".join(filter(str.isalpha, part))
        if len(part) <= STRETCH:
            parts.append(part)
        else:
            parts += [part[i : i + STRETCH] for i in range(0, len(part) - STRETCH // 2, STRETCH // 2)]
    return parts


def subsequences(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, code and weight of each gapped four-letter subsequence; a string's weights have norm 1.

    Both ends of a string count as a letter, so beginnings and endings tell.
    Letters beyond a to z share four codes.
    """
    flat = "".join(f"{EDGE}{s}{EDGE}{PADDING}" for s in strings)
    points = np.frombuffer(flat.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(points > ord(EDGE), 28 + points % 4, np.maximum(points - 96, 0))
    owner_of = np.repeat(np.arange(len(strings)), [len(s) + 2 + SPAN for s in strings])
    owners, found, weights = [], [], []
    for offsets in OFFSETS:
        letters = [codes[o : len(codes) - SPAN + o] for o in offsets]
        at = np.flatnonzero((letters[0] > 0) & (letters[1] > 0) & (letters[2] > 0) & (letters[3] > 0))
        a, b, c, d = (x[at] for x in letters)
        owners.append(owner_of[at])
        found.append(a << 15 | b << 10 | c << 5 | d)
        weights.append(np.full(len(at), DECAY ** (offsets[-1] - 3), np.float32))
    owner, weight = np.concatenate(owners), np.concatenate(weights)
    norms = np.sqrt(np.bincount(owner, weight**2, len(strings)))
    return owner, np.concatenate(found), weight / norms[owner]


@dataclass
class ToxicityModel:
    """A number per subsequence, and the line that turns the worst stretch's sum into a log-odds."""

    table: np.ndarray
    slope: float
    offset: float

    def margins(self, strings: list[str]) -> np.ndarray:
        """The machine's output for each string; -1, as for a clean one, if it is too short to have subsequences."""
        outputs = np.empty(len(strings))
        for first in range(0, len(strings), AT_ONCE):
            some = strings[first : first + AT_ONCE]
            owner, code, weight = subsequences(some)
            sums = np.bincount(owner, self.table[code] * weight, len(some))
            outputs[first : first + AT_ONCE] = np.where(np.bincount(owner, minlength=len(some)) > 0, sums, -1.0)
        return outputs

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability that each text is toxic; an empty text is judged as an empty stretch."""
        bags = [set(stretches(t)) or {""} for t in texts]
        strings = list(set().union(*bags))
        margin = dict(zip(strings, self.margins(strings).tolist(), strict=True))
        worst = np.array([max(map(margin.__getitem__, bag)) for bag in bags])
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def fit(texts: Iterable[tuple[str | None, int]], toxic_share: float) -> ToxicityModel:
    """Train on texts (sentences or whole documents) labelled 1 for toxic and 0 for clean.

    ``toxic_share`` is the share of toxic texts where scores will be used; the
    sample itself may be balanced. With only one class present every score is
    that share.
    """
    numbers: dict[str, int] = {}
    bags, labels = [], []
    for text, label in texts:
        bags.append(np.array(sorted({numbers.setdefault(s, len(numbers)) for s in stretches(text) or [""]})))
        labels.append(label)
    toxic = np.array(labels, bool)
    prior = np.clip(toxic_share, 1e-3, 1 - 1e-3)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(TABLE_SIZE, np.float32), 0.0, float(np.log(prior / (1 - prior))))
    strings, members = list(numbers), np.concatenate(bags)
    starts = np.append(0, np.cumsum([len(b) for b in bags])[:-1])
    in_toxic = np.repeat(toxic, [len(b) for b in bags])
    share = [np.bincount(members[in_toxic == t], minlength=len(strings)) / (toxic == t).sum() for t in (True, False)]
    link = (share[0] - share[1]) / np.sqrt(share[0] + share[1])

    by_link = np.argsort(-link, kind="stable")
    common = np.argsort(-share[1], kind="stable")
    spread = by_link[:: max(1, len(by_link) // (LANDMARKS // 4))]
    chosen = np.unique(np.concatenate([by_link[: LANDMARKS // 2], common[: LANDMARKS // 4], spread[: LANDMARKS // 4]]))
    landmarks = Landmarks([strings[i] for i in chosen])

    # A string that clean texts use about as often says nothing about a toxic one.
    telling = share[1] <= share[0] / 4
    # Clean strings that once looked worst stay in the training set beside the common ones.
    margin, seen = link, common[: 2 * LANDMARKS]
    for _ in range(PASSES):
        seen = np.union1d(seen, _worst_members(margin, members, starts)[~toxic])
        evidence = _worst_members(np.where(telling, margin, margin.min() - 1), members, starts)[toxic]
        evidence = evidence[telling[evidence]]
        examples = np.concatenate([evidence, seen])
        target = np.append(np.ones(len(evidence)), -np.ones(len(seen)))
        # A mistake on a string that many clean texts hold costs more.
        cost = np.append(np.ones(len(evidence)), np.sqrt(share[1][seen]))
        table = landmarks.fold(_train(landmarks.features([strings[i] for i in examples]), target, cost))
        model = ToxicityModel(table, 1.0, 0.0)
        margin = model.margins(strings)
    worst = margin[_worst_members(margin, members, starts)]
    weight = np.where(toxic, prior / toxic.mean(), (1 - prior) / (1 - toxic.mean()))
    return ToxicityModel(table, *_calibrate(worst, toxic, weight))


def _worst_members(margin: np.ndarray, members: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each bag, the member with the largest margin."""
    own = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(members))))
    order = np.lexsort((margin[members], own))
    return members[order[np.append(starts[1:], len(members)) - 1]]


class Landmarks:
    """Nyström features: the kernel with each landmark, whitened by the kernel among landmarks."""

    def __init__(self, strings: list[str]):
        owner, code, weight = subsequences(strings)
        self.codes, column = np.unique(code, return_inverse=True)
        self.vectors = np.zeros((len(strings), len(self.codes)), np.float32)
        np.add.at(self.vectors, (owner, column), weight)
        values, vectors = np.linalg.eigh(self.vectors @ self.vectors.T)
        kept = values > 1e-4 * values.max()
        self.whiten = (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)

    def features(self, strings: list[str]) -> np.ndarray:
        parts = []
        for first in range(0, len(strings), 500):
            some = strings[first : first + 500]
            owner, code, weight = subsequences(some)
            column = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            known = self.codes[column] == code
            dense = np.zeros((len(some), len(self.codes)), np.float32)
            np.add.at(dense, (owner[known], column[known]), weight[known])
            parts.append(dense @ self.vectors.T @ self.whiten)
        return np.concatenate(parts)

    def fold(self, weights: np.ndarray) -> np.ndarray:
        """The table whose sums over a string's subsequences equal the machine's output."""
        table = np.zeros(TABLE_SIZE, np.float32)
        table[self.codes] = (self.whiten @ weights) @ self.vectors
        return table


def _train(features: np.ndarray, target: np.ndarray, cost: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss and equal total cost per class."""
    share = cost / np.where(target > 0, cost[target > 0].sum(), cost[target < 0].sum())
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        active = target * (features @ weights) < 1
        some, pull = features[active], share[active, None] * features[active]
        new = np.linalg.solve(some.T @ pull + penalty * np.eye(len(weights)), pull.T @ target[active])
        if np.abs(new - weights).max() < 1e-6:
            break
        weights = new
    return weights


def _calibrate(margin: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margin to probability, by Newton steps on smoothed labels."""
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, line = np.stack([margin, np.ones(len(margin))], axis=1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2) * len(margin)
        step = np.linalg.solve(curve, x.T @ (weight * (target - p)))
        line = line + step * min(1.0, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Fit on a sample of at most ``per_class`` toxic and as many clean labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values are ignored,
    as are labels without a document. The sample is drawn by a hash of the id,
    so it is the same on every run.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    share = known.agg(F.avg("toxic")).first()[0]
    picked = [
        known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for t in (0, 1)
    ]
    # At most 2 * per_class ids, so sending them to every task is safe.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    return fit(((r["text"], r["toxic"]) for r in sample.select("text", "toxic").toLocalIterator()), share or 0.0)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity``, from 0 to 1; a column of that name is replaced.

    Only the text decides. A NULL text is scored as an empty one.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.table, model.slope, model.offset))
    kept = [c for c in docs.columns if c != "toxicity"]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))
    schema = with_columns(rows, "row", "toxicity double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = ToxicityModel(*sent.value)
        for piece in pieces(batches):
            judged = pa.array(fitted.scores(piece.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([piece.column(0), judged], names=["row", "toxicity"])

    return rows.mapInArrow(run, schema).select("row.*", "toxicity")
