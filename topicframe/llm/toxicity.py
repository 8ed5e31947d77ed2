"""Toxicity scores: a lexicon learned from labelled documents, matched despite misspelling.

The lexicon's trie is intersected with a Levenshtein automaton of distance one. The product is one
deterministic automaton over letters of any script, in lower case, which all words of a partition
run through at the same time.
Ordinary words that are one edit from a term are told from misspellings by the labelled documents.
Each match weighs as much as its term tells about the label, and less where the words around it
show that it is quoted. A document's score follows from the sum of its matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from topicframe.llm import words
from topicframe.llm.samples import labelled_sample

#: Documents count as near copies if so many of so many smallest hashes of their word triples agree.
COPY_HASHES, COPY_AGREE, BAND = 32, 22, 4
#: Labelled documents that the lexicon and the scores are fitted on, at most.
MOST_LABELLED = 8000
#: Terms in the lexicon, at most.
MOST_TERMS = 300
#: Shortest and longest stem that is learned.
SHORTEST, LONGEST = 4, 12
#: Toxic documents that a term must be found in.
LEAST_DOCUMENTS = 3
#: How unlikely a term's count must be by chance: the natural logarithm of the odds against it, at
#: least. Where more stems are tried, chance has more tries, and the odds must exceed their number.
LEAST_EVIDENCE = 8.0
#: Logarithm of how much more often toxic documents must have a term, or a misspelling that others have too.
LEAST_TELLS = 2.0
#: Words on either side of a match that tell whether it is quoted.
WINDOW = 5
#: What a quoted, and what a misspelled match still weighs.
QUOTED, MISSPELLED = 0.3, 0.7
#: Words that introduce a quotation, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says wrote writes quote quoted called word term sagte sagt schrieb schreibt nannte zitat wort begriff "
    "dit écrit écrivait appelé citation mot terme dijo dice escribió escribe llamó cita palabra término".split()
)
MARKS = ('"', "“", "”", "„", "«", "»")

#: Texts are matched in slices of about this many bytes: each letter takes far more while it is.
SLICE_BYTES = 1 << 20

_DEAD = 0


def _reach(places: dict[int, int], node: int, edits: int, children: list[dict[int, int]]) -> None:
    """Add a place in the trie, and those that follow if letters are left out."""
    if edits <= 1 and places.get(node, 2) > edits:
        places[node] = edits
        for child in children[node].values():
            _reach(places, child, edits + 1, children)


def _steps(state: frozenset, letter: int | None, children: list[dict[int, int]]) -> frozenset:
    """Places (node, edits) in the trie after one more letter; None is one that no place expects."""
    out: dict[int, int] = {}
    for node, edits in state:
        if letter in children[node]:
            _reach(out, children[node][letter], edits, children)
        if edits == 0:
            _reach(out, node, 1, children)  # a letter too many
            for child in children[node].values():  # another letter
                _reach(out, child, 1, children)
    return frozenset(out.items())


@dataclass
class Lexicon:
    """Terms with weights, and the automaton that finds them.

    A word matches a term that it starts with, or that its beginning differs from in one letter. The
    second kind is a misspelling unless `ordinary` has its spelling: the letters up to the first
    one after the term, in lower case.
    """

    terms: list[str]
    weights: list[float]
    ordinary: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        spelled = [[ord(letter) for letter in t] for t in self.terms]
        known = sorted({letter for t in spelled for letter in t})
        self.known = np.array(known, np.uint32)
        children, term_of = self._trie(spelled)
        places: dict[int, int] = {}
        _reach(places, 0, 0, children)
        start = frozenset(places.items())
        states, rows = {start: 1}, [[_DEAD] * (len(known) + 1)]
        found: list[tuple[int, float]] = [(-1, 0.0)]
        queue = [start]
        for state in queue:
            ends = min(((edits, term_of[node]) for node, edits in state if node in term_of), default=(0, -1))
            found.append((ends[1], MISSPELLED if ends[0] else 1.0))
            expected = {letter for node, _ in state for letter in children[node]}
            after = {letter: _steps(state, letter, children) for letter in (None, *expected)}
            for places_after in after.values():
                if places_after and places_after not in states:
                    states[places_after] = len(states) + 1
                    queue.append(places_after)
            rows.append([states.get(after.get(letter, after[None]), _DEAD) for letter in (None, *known)])
        self.found = np.array([f[0] for f in found])
        self.share = np.array([f[1] for f in found])
        self.table = np.array(rows, np.int64)

    @staticmethod
    def _trie(spelled: list[list[int]]) -> tuple[list[dict[int, int]], dict[int, int]]:
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for k, term in enumerate(spelled):
            node = 0
            for letter in term:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            if node:
                ends.setdefault(node, k)
        return children, ends

    def match(self, found: words.Words, bounds: np.ndarray) -> list[tuple[int, int, int, float, str]]:
        """Matches: their words, starts, terms, the share of the term's weight they earn, and spellings.

        A match can start at every run of letters, so also behind punctuation inside a word. It
        ends with a letter, at the term itself or else as late as it can.
        """
        chars = words.find_characters(found.data)
        column = np.searchsorted(self.known, chars.folded) if len(self.known) else np.zeros(len(chars.folded), np.int64)
        column[column == len(self.known)] = 0
        column = np.where(self.known[column] == chars.folded, column + 1, 0) if len(self.known) else column
        inside, ends = chars.is_letter, np.searchsorted(chars.start, found.end)
        first = np.flatnonzero(words.run_starts(inside, np.searchsorted(chars.start, bounds)))
        word = np.searchsorted(found.start, chars.start[first], "right") - 1
        at, state, place = np.arange(len(first)), np.full(len(first), 1), first.copy()
        result, end = np.zeros(len(first), np.int64), first.copy()
        while len(at):
            state = self.table[state, column[place]]
            ended = (self.found[state] >= 0) & inside[place]
            place = place + 1
            result[at[ended]], end[at[ended]] = state[ended], place[ended]
            alive = (state != _DEAD) & (place < ends[word[at]]) & ~(ended & (self.share[state] == 1))
            at, state, place = at[alive], state[alive], place[alive]
        hits = np.flatnonzero(result)
        word, first, end, result = word[hits], first[hits], end[hits], result[hits]
        more = np.minimum(end, len(inside) - 1)
        end = end + (inside[more] & (end < ends[word]))  # the first letter after the term
        rows = zip(*(x.tolist() for x in (word, chars.start[first], self.found[result], self.share[result], first, end)), strict=True)
        spelled = ((w, start, term, share, chars.text(low, high)) for w, start, term, share, low, high in rows)
        return [m for m in spelled if m[3] == 1 or m[4] not in self.ordinary]


def _quoted(found: words.Words, start: int, low: int, high: int) -> bool:
    """Whether the words `low:high` around the match at `start` show a quotation."""
    before = found.data[found.start[low] : start].tobytes().decode(errors="replace")
    after = found.data[start : found.end[high - 1]].tobytes().decode(errors="replace")
    if any(m in before for m in MARKS) and any(m in after for m in MARKS):
        return True
    return not REPORTING.isdisjoint(w.strip(".,:;!?()").lower() for w in before.split())


def _weigh(texts: pa.Array, lexicon: Lexicon) -> Iterator[tuple[int, np.ndarray]]:
    """(index of the first text, sum of each text's matches), each term counted once at its best."""
    for low, data, bounds in words.slices(texts, SLICE_BYTES):
        found = words.find_words(data, bounds)
        owner = found.text_of_word()
        best: dict[tuple[int, int], float] = {}
        for word, start, term, share, _ in lexicon.match(found, bounds):
            text = int(owner[word])
            first, last = max(found.first[text], word - WINDOW), min(found.first[text + 1], word + WINDOW + 1)
            weight = lexicon.weights[term] * share * (QUOTED if _quoted(found, start, first, last) else 1.0)
            best[text, term] = max(best.get((text, term), 0.0), weight)
        total = np.zeros(len(bounds) - 1)
        for (text, _), weight in best.items():
            total[text] += weight
        yield low, total


def _tells(bad_all: int, good_all: int) -> Column:
    """Logarithm of how much more often toxic documents have something, from its counts `bad` and `good`."""
    return F.log((F.col("bad") + 0.5) / (bad_all + 1.0)) - F.log((F.col("good") + 0.5) / (good_all + 1.0))


def without_copies(sample: DataFrame) -> DataFrame:
    """The rows `doc_id, text, toxic` with one of each group of near copies that are labelled alike.

    Of a group, the smallest id stays. Texts that only share a passage are no copies. The sample is
    bounded, and so are the few hashes of each text that reach the driver.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = words.seeds(COPY_HASHES, salt=31)
        for batch in batches:
            for low, data, bounds in words.slices(batch.column(2)):
                found, first = words.shingles(words.find_words(data, bounds), 3)
                some = np.flatnonzero(np.diff(first))
                least = np.stack([np.minimum.reduceat(found * f, first[some]) for f in factors], 1) if len(some) else np.zeros((0, COPY_HASHES), np.uint64)
                edges = np.arange(0, least.size + 1, COPY_HASHES, dtype=np.int32)
                rows = pa.array(low + some)
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(least.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), lists], names=["doc_id", "toxic", "least"])

    rows = sample.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text")
    table = rows.mapInArrow(hashed, "doc_id long, toxic int, least array<long>").toPandas().sort_values(["doc_id", "toxic"])
    if not len(table):
        return sample
    ids, toxic, least = table["doc_id"].to_numpy(), table["toxic"].to_numpy(), np.stack(table["least"].to_numpy())
    copy = np.zeros(len(ids), bool)
    for band in range(0, COPY_HASHES, BAND):
        first: dict[tuple, int] = {}
        for i, key in enumerate(zip(toxic.tolist(), *least[:, band : band + BAND].T.tolist())):
            other = first.setdefault(key, i)
            copy[i] |= other != i and (least[i] == least[other]).sum() >= COPY_AGREE
    gone = sample.sparkSession.createDataFrame([(i,) for i in sorted(set(ids[copy].tolist()))], "doc_id long")
    return sample.join(F.broadcast(gone), "doc_id", "left_anti")


def learn_terms(sample: DataFrame) -> tuple[list[str], list[float]]:
    """The stems that tell toxic documents from others, with weights, from rows `text, toxic`.

    A stem's weight is the logarithm of how much more often toxic documents have it.
    """
    spoken = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) > 0)
    rows = sample.select(F.coalesce(F.col("toxic"), F.lit(0)).cast("int").alias("toxic"), spoken.alias("words"))
    stems = F.array_distinct(
        F.flatten(
            F.transform(
                F.array_distinct("words"),
                lambda w: F.when(
                    F.length(w) >= SHORTEST,
                    F.transform(
                        F.sequence(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST))), lambda n: F.substring(w, 1, n)
                    ),
                ).otherwise(F.array().cast("array<string>")),
            )
        )
    )
    counts = (
        rows.select("toxic", F.explode(stems).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where(F.col("bad") + F.col("good") >= LEAST_DOCUMENTS)
    )
    least_evidence = max(LEAST_EVIDENCE, math.log(max(counts.count(), 1)))
    sizes = dict(rows.groupBy("toxic").count().collect())
    bad_all, good_all = sizes.get(1, 0), sizes.get(0, 0)
    tells = _tells(bad_all, good_all)
    both = (F.col("bad") + F.col("good")) / max(bad_all + good_all, 1)
    evidence = F.col("bad") * F.log(F.col("bad") / (both * bad_all)) + F.col("good") * F.log(
        F.greatest("good", F.lit(0.5)) / (both * max(good_all, 1))
    )
    top = (
        counts.where(F.col("bad") >= LEAST_DOCUMENTS)
        .withColumn("tells", tells)
        .where((F.col("tells") > LEAST_TELLS) & (evidence > least_evidence))
        .orderBy(F.desc(F.col("tells") * F.sqrt("bad")), "stem")
        .limit(10 * MOST_TERMS)
        .collect()
    )
    found = {r.stem: r for r in top}
    longer: dict[str, list[str]] = {}
    for stem in found:
        longer.setdefault(stem[:-1], []).append(stem)
    chosen: dict[str, float] = {}
    for stem in sorted(found, key=lambda s: (len(s), s)):
        if any(stem[:n] in chosen for n in range(SHORTEST, len(stem))):
            continue
        # a longer stem in as many documents says more about how the term is spelled
        while more := [s for s in longer.get(stem, ()) if found[s].bad >= 0.9 * found[stem].bad]:
            stem = more[0]
        # and where longer stems tell much more, those are the terms
        if all(found[s].tells <= found[stem].tells + 1 for s in longer.get(stem, ())):
            chosen[stem] = found[stem].tells
    kept = sorted(chosen, key=lambda s: (-chosen[s] * found[s].bad ** 0.5, s))[:MOST_TERMS]
    return kept, [chosen[s] for s in kept]


def ordinary_spellings(sample: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Spellings one edit from a term that documents which aren't toxic have about as often."""

    @F.arrow_udf(ArrayType(StringType()))
    def near(texts: pa.Array) -> pa.Array:
        out: list[set[str]] = [set() for _ in range(len(texts))]
        for low, data, bounds in words.slices(texts, SLICE_BYTES):
            found = words.find_words(data, bounds)
            owner = found.text_of_word()
            for word, _, _, share, spelling in lexicon.match(found, bounds):
                if share < 1:
                    out[low + int(owner[word])].add(spelling)
        return pa.array([sorted(s) for s in out], pa.list_(pa.string()))

    sizes = dict(sample.groupBy("toxic").count().collect())
    counts = sample.select("toxic", F.explode(near("text")).alias("spelling")).groupBy("spelling")
    counts = counts.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    usual = counts.where((F.col("good") > 0) & (_tells(sizes.get(1, 0), sizes.get(0, 0)) <= LEAST_TELLS))
    return frozenset(r.spelling for r in usual.select("spelling").collect())


@dataclass
class ToxicityModel:
    """A lexicon, and the line that turns a document's matches into a score."""

    lexicon: Lexicon
    slope: float
    offset: float


def matches(text: Column | str, lexicon: Lexicon) -> Column:
    """The sum of a text's matches; 0 for null and empty texts."""

    @F.arrow_udf(DoubleType())
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(total for _, total in _weigh(texts, lexicon))]))

    return run(text)


def _fit_line(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Slope and offset of a logistic regression of y on x, held near a plain first line."""
    first = np.array([1.0, -3.0])

    def loss(line: np.ndarray) -> float:
        z = line[0] * x + line[1]
        return float((n * (np.logaddexp(0, z) - y * z)).sum() + 0.5 * ((line - first) ** 2).sum())

    line = first
    for _ in range(30):
        p = 0.5 * (1 + np.tanh(0.5 * (line[0] * x + line[1])))
        v = n * p * (1 - p)
        slope = np.array([(n * (p - y) * x).sum(), (n * (p - y)).sum()]) + line - first
        curve = np.array([[(v * x * x).sum(), (v * x).sum()], [(v * x).sum(), v.sum()]]) + np.eye(2)
        step = np.linalg.solve(curve, slope)
        while loss(line - step) > loss(line) and np.abs(step).max() > 1e-9:
            step = step / 2
        line = line - step
    return line


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn a lexicon and scores from `doc_id, text` and `doc_id, toxic`, on at most `most` labels.

    Null labels are left out. Without toxic documents, or without labels, nothing is toxic.
    """
    sample = labelled_sample(docs, labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), most)
    lexicon = Lexicon(*learn_terms(without_copies(sample)))
    lexicon.ordinary = ordinary_spellings(sample, lexicon)
    rows = sample.select("toxic", F.round(matches("text", lexicon), 1).alias("x"))
    seen = rows.groupBy("toxic", "x").count().collect()  # as many rows as there are sums of a few terms
    x, y, n = (np.array([r[k] for r in seen], float) for k in ("x", "toxic", "count"))
    line = _fit_line(x, y, n)
    return ToxicityModel(lexicon, float(line[0]), float(line[1]))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The likelihood that a whole text is toxic, 0 to 1.

    Null and empty texts score as texts without a match. Equal texts score alike.
    """
    return 1 / (1 + F.exp(-(matches(text, model.lexicon) * model.slope + model.offset)))
