"""Toxicity from a weighted grammar of attacks.

A lexicon names the part that a word can play in an attack: insult, threat,
target, negation or report. Insults are known words and word beginnings that
labelled texts teach. Three small finite-state transducers read the parts of a
clause in turn: the first takes force from what is negated, the second from
what is only reported, the third scores what is left, more if a target stands
in the same clause. They are composed into one machine, which reads each clause
that has an insult or a threat once. Labelled texts then tell how much matched
evidence makes a text toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.language import split
from parcelscope.llm.words import slices

WORD, INSULT, THREAT, TARGET, NEGATION, REPORT, WEAK = range(7)

#: Words that start out in the lexicon, lower case.
KNOWN = {
    INSULT: """idiot idiots moron morons stupid dumb fool loser losers pathetic scum trash garbage
        worthless disgusting clown jerk imbecile cretin dummkopf trottel abschaum dumm connard
        imbécile crétin idiota imbécil estúpido basura""".split(),
    THREAT: """kill killing hurt destroy beat stab shoot punish töten umbringen tuer frapper matar
        golpear""".split(),
    TARGET: """you your yours you're u he she they them him her these those people du dich dir ihr
        euch tu toi te vous tú ti usted ustedes""".split(),
    NEGATION: """not no never isn't aren't wasn't don't doesn't nobody nicht kein keine nie pas jamais
        aucun nunca ningún""".split(),
    REPORT: """said says say called calls told wrote claimed quote quoted quoting allegedly sagte
        schrieb dit écrit dijo escribió""".split(),
}
#: Lengths of the word beginnings that labelled texts can teach.
STEMS = range(4, 9)
#: Words after a negation that it takes force from.
REACH = 3
CLAUSE_END = re.compile(r"[.,;:!?]\W*$")
EDGE = re.compile(r"^[\W_]+|[\W_]+$")


@dataclass
class Transducer:
    """``arcs[state, symbol]`` gives the next state, the symbol passed on and its weight."""

    arcs: dict = field(default_factory=dict)
    start: object = 0

    def then(self, other: Transducer) -> Transducer:
        """The machine in which ``other`` reads what this one passes on; weights multiply."""
        made, start = {}, (self.start, other.start)
        todo, seen = [start], {start}
        while todo:
            here = todo.pop()
            for (state, symbol), (next_one, passed, weight) in self.arcs.items():
                if state != here[0]:
                    continue
                next_two, out, more = other.arcs[here[1], passed]
                made[here, symbol] = ((next_one, next_two), out, weight * more)
                if (next_one, next_two) not in seen:
                    seen.add((next_one, next_two))
                    todo.append((next_one, next_two))
        return Transducer(made, start)

    def weigh(self, symbols: list[int], strengths: list[float]) -> float:
        """Sum of the weights along the path, each times the strength of its word."""
        state, total = self.start, 0.0
        for symbol, strength in zip(symbols, strengths):
            state, _, weight = self.arcs[state, symbol]
            total += weight * strength
        return total


def negations() -> Transducer:
    """Insults and threats shortly after a negation become weak."""
    arcs = {}
    for left in range(REACH + 1):
        for symbol in range(7):
            passed = WEAK if left and symbol in (INSULT, THREAT) else symbol
            arcs[left, symbol] = (REACH if symbol == NEGATION else max(0, left - 1), passed, 1.0)
    return Transducer(arcs)


def reports() -> Transducer:
    """Insults and threats after a verb of reporting become weak until the clause ends."""
    return Transducer({(told, symbol): (int(told or symbol == REPORT),
                                        WEAK if told and symbol in (INSULT, THREAT) else symbol, 1.0)
                       for told in (0, 1) for symbol in range(7)})


def attacks() -> Transducer:
    """Weighs insults, more with a target, and threats with a target; the state is what came."""
    arcs = {}
    for target in (False, True):
        for waiting in (None, INSULT, THREAT):
            for symbol in range(7):
                came, weight = (target, waiting), 0.0
                if symbol == INSULT:
                    came, weight = (target, None if target else INSULT), 1.0 if target else 0.6
                elif symbol == THREAT:
                    came, weight = (target, None if target else THREAT), 1.0 if target else 0.0
                elif symbol == TARGET:
                    came, weight = (True, None), {None: 0.0, INSULT: 0.4, THREAT: 1.0}[waiting]
                elif symbol == WEAK:
                    weight = 0.1
                arcs[(target, waiting), symbol] = (came, symbol, weight)
    return Transducer(arcs, (False, None))


GRAMMAR = negations().then(reports()).then(attacks())


@dataclass
class Toxicity:
    """The lexicon and how evidence turns into a score."""

    stems: dict[str, float]  # learned beginnings of insults, with their strength
    level: float = -3.0
    slope: float = 4.0

    def parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The part each word can play, its strength, and whether a clause ends with it."""
        known = {word: part for part, own in KNOWN.items() for word in own}
        part, strength = np.zeros(len(words), np.int8), np.ones(len(words))
        for k, word in enumerate(words):
            word = EDGE.sub("", word.lower())
            part[k] = known.get(word, WORD)
            if part[k] == WORD:
                for size in STEMS:
                    if size <= len(word) and word[:size] in self.stems:
                        part[k], strength[k] = INSULT, self.stems[word[:size]]
        ends = np.fromiter((CLAUSE_END.search(w) is not None for w in words), bool, len(words))
        return part, strength, ends

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Summed weight of the attacks matched in each text."""
        words, codes, starts = split(texts)
        found = np.zeros(len(texts))
        part, strength, ends = self.parts(words)
        hits = np.nonzero(np.isin(part, (INSULT, THREAT))[codes])[0]
        if not len(hits):
            return found
        # A clause begins after the end of another, or with a text.
        begins = np.unique(np.concatenate([starts[:-1], np.nonzero(ends[codes])[0] + 1]))
        clauses = np.unique(np.searchsorted(begins, hits, side="right") - 1)
        bounds = np.append(begins, len(codes))
        texts_of = np.searchsorted(starts, begins[clauses], side="right") - 1
        for clause, text in zip(clauses, texts_of):
            own = codes[bounds[clause]:bounds[clause + 1]]
            found[text] += GRAMMAR.weigh(part[own].tolist(), strength[own].tolist())
        return found

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.level + self.slope * np.log1p(evidence))))


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
          sample: int = 20_000, most_stems: int = 5_000, significance: float = 25.0,
          seed: int = 11) -> Toxicity:
    """Learn from about ``sample`` rows of ``labelled`` (label 0 or 1), or from all if fewer.

    A word beginning becomes an insult if texts with it are mostly toxic and its
    log-likelihood ratio is at least ``significance``; the ``most_stems`` most
    significant are kept. Rows without a text or label teach nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"),
                           F.col(label_col).cast("int").alias("toxic")).dropna()
    share = min(1.0, sample / max(1, rows.select("toxic").count()))
    if share < 1:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / float(1 << 53)
        rows = rows.filter(draw < share)
    sizes = dict(rows.groupBy("toxic").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return Toxicity({})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            words, codes, starts = split(batch.column(0))
            clean = [EDGE.sub("", w.lower()) for w in words]
            stems = [[w[:n] for n in STEMS if n <= len(w)] for w in clean]
            found: dict[str, list[int]] = {}
            for toxic, start, end in zip(batch.column(1).to_pylist(), starts, starts[1:]):
                for stem in {s for c in set(codes[start:end].tolist()) for s in stems[c]}:
                    found.setdefault(stem, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), *(pa.array([c[k] for c in found.values()],
                                                                pa.int64()) for k in (0, 1))],
                ["stem", "clean", "toxic"])

    texts = float(sizes[0] + sizes[1])
    seen = F.col("clean") + F.col("toxic")
    surplus = sum(2 * F.col(name) * F.log(F.greatest(F.col(name), F.lit(1)) * texts
                                          / (seen * float(sizes[value])))
                  for value, name in enumerate(("clean", "toxic")))
    stems = (rows.mapInArrow(count, "stem string, clean bigint, toxic bigint")
             .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .filter((F.col("toxic") > 2 * F.col("clean")) & (surplus >= significance))
             .orderBy(surplus.desc(), "stem").limit(most_stems)
             .select("stem", F.col("toxic") / seen).collect())
    model = Toxicity(dict(map(tuple, stems)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            yield pa.RecordBatch.from_arrays(
                [pa.array(model.evidence(batch.column(0))), batch.column(1)], ["found", "toxic"])

    pairs = rows.mapInArrow(weigh, "found double, toxic int").toPandas()
    model.level, model.slope = logistic(np.log1p(pairs["found"].to_numpy()),
                                        pairs["toxic"].to_numpy())
    return model


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Level and slope of a logistic curve through (x, y), by Newton's method with a small ridge."""
    rows, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ beta))
        slope = rows.T @ (y - p) - ridge * beta
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def rate(docs: DataFrame, model: Toxicity, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1) and ``evidence`` of every text, with its id.

    A null text counts as empty. Other columns of ``docs`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = model.evidence(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.scores(found)), pa.array(found)],
                ["id", "score", "evidence"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, text_col)
            .mapInArrow(run, f"id {kind}, score double, evidence double")
            .withColumnRenamed("id", id_col))
