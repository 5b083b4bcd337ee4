"""Toxicity of texts by a weighted finite-state grammar over their clauses.

Words become symbols: insult, threat, target, negation, report or quote, else
other. Three transducers read the symbols of a clause one after the other. The
first marks what is quoted or reported, the second what is negated, and the
third matches insults and threats, alone or with the person they are aimed at.
They are composed into one table, so each symbol is looked up once. A text is
scored by the matches of its clauses, not by single words.

Threats, targets, negations and reports are fixed lists for four languages.
Insults are learned, as word beginnings that labelled toxic texts have far more
often than clean ones; so are the weights of the kinds of matches.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.words import small_batches

LEARNED_TEXTS = 20_000
SHORTEST_STEM, LONGEST_STEM = 4, 8
_CLAUSE_CHARS = 1 << 20
_MOST_STEMS = 300_000
_MOST_WORDS = 100_000

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, QUOTE, END = range(8)
# Words of English, German, French and Spanish, in this order.
WORDS = {
    THREAT: "kill hurt destroy beat burn murder töten schlagen vernichten tuer frapper brûler matar golpear quemar",
    TARGET: "you your he she they du dich dir ihr tu toi vous ton tú vosotros ustedes",
    NEGATION: "not no never without nicht kein keine nie ne pas jamais sans nunca sin",
    REPORT: "said says wrote called calls claimed sagte schrieb nannte dit écrit appelle dijo escribió llamó",
}
_SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split()} | dict.fromkeys('"“”«»„', QUOTE)
_TOKEN = re.compile(r'[^\W\d_]+|["“”«»„]|[.,;:!?\n]')
_CLAUSE_END = frozenset(".,;:!?\n")

# What the transducers make of insults and threats.
REPORTED, NEGATED, AIMED, ALONE = range(8, 12)
MATCHES = (REPORTED, NEGATED, AIMED, ALONE)
Step = Callable[[int, int], tuple[int, int]]


def _reported_speech(state: int, symbol: int) -> tuple[int, int]:
    """After a reporting verb, or inside quotes, insults and threats are someone else's. State: 1 said, 2 quoted."""
    if symbol == END:
        return state & 2, symbol
    if symbol == QUOTE:
        return state ^ 2, OTHER
    if symbol == REPORT:
        return state | 1, OTHER
    return state, REPORTED if state and symbol in (INSULT, THREAT) else symbol


def _negated(state: int, symbol: int) -> tuple[int, int]:
    """A negation reaches over the next three words. State: the words still in reach."""
    if symbol in (NEGATION, END):
        return (3, OTHER) if symbol == NEGATION else (0, symbol)
    return max(0, state - 1), NEGATED if state and symbol in (INSULT, THREAT) else symbol


def _aimed(state: int, symbol: int) -> tuple[int, int]:
    """An insult stands alone or after its target; a threat needs one. State: 1 target named, 2 threat open."""
    if symbol == END:
        return 0, symbol
    if symbol == TARGET:
        return 1, AIMED if state == 2 else OTHER
    if symbol == THREAT:
        return (state, AIMED) if state == 1 else (2, OTHER)
    return state, (AIMED if state == 1 else ALONE) if symbol == INSULT else symbol


def compose(*steps: Step) -> list[list[tuple[int, int]]]:
    """One transducer that reads what each of ``steps`` makes of the one before: next state and output by symbol."""
    numbers, table = {(0,) * len(steps): 0}, []
    for at in count():
        if at == len(numbers):
            return table
        states, row = list(numbers)[at], []
        for symbol in range(END + 1):
            reached = []
            for step, state in zip(steps, states):
                state, symbol = step(state, symbol)
                reached.append(state)
            row.append((numbers.setdefault(tuple(reached), len(numbers)), symbol))
        table.append(row)


GRAMMAR = compose(_reported_speech, _negated, _aimed)


class ToxicityModel(NamedTuple):
    """Weights of insulting word beginnings, and of a constant, the text's length and each kind of match."""

    stems: dict[str, float]
    weights: tuple[float, ...]


def _tokens(text: str) -> Iterator[list[str]]:
    """The words and marks of a text in lower case, in parts of about ``_CLAUSE_CHARS`` that end at a white space."""
    at = 0
    while at < len(text):
        end = at + _CLAUSE_CHARS
        while end < len(text) and not text[end].isspace():
            end += 1
        yield _TOKEN.findall(unicodedata.normalize("NFC", text[at:end]).lower())
        at = end


class _Reader:
    """Symbols and weights of words; those read last are remembered by their first characters."""

    def __init__(self, stems: dict[str, float]):
        self.stems, self.known = stems, {}

    def _read(self, word: str) -> tuple[int, float]:
        if word in _CLAUSE_END:
            return END, 0.0
        if word in _SYMBOLS:
            return _SYMBOLS[word], 1.0
        weight = max((self.stems.get(word[:size], 0.0) for size in range(SHORTEST_STEM, len(word) + 1)), default=0.0)
        return (INSULT if weight else OTHER), weight

    def matches(self, text: str) -> list[float]:
        """The text's number of words as a logarithm, and the summed weights of each kind of match."""
        sums, size, state, known = dict.fromkeys(MATCHES, 0.0), 0, 0, self.known
        for tokens in _tokens(text):
            size += len(tokens)
            for word in tokens:
                # No stem or listed word is longer, so longer words read alike.
                word = word[:LONGEST_STEM + 2]
                if word not in known:
                    if len(known) >= _MOST_WORDS:
                        known.clear()
                    known[word] = self._read(word)
                symbol, weight = known[word]
                state, found = GRAMMAR[state][symbol]
                if found >= REPORTED:
                    sums[found] += weight
        return [float(np.log1p(size)), *(float(np.log1p(total)) for total in sums.values())]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word beginning is, added up within the task as far as memory allows."""
    counts: tuple[Counter, Counter] = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        stems = list(counts[0] | counts[1])
        rows = [pa.array(stems, pa.string()), *(pa.array([kind[stem] for stem in stems], pa.int64()) for kind in counts)]
        for kind in counts:
            kind.clear()
        return pa.RecordBatch.from_arrays(rows, ["stem", "clean", "toxic"])

    for batch in small_batches(batches, "text"):
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {word[:LONGEST_STEM] for tokens in _tokens(text) for word in tokens}
            counts[toxic].update({word[:size] for word in words for size in range(SHORTEST_STEM, len(word) + 1)})
            if len(counts[0]) + len(counts[1]) > _MOST_STEMS:
                yield flush()
    yield flush()


def _insults(texts: DataFrame) -> dict[str, float]:
    """Word beginnings that tell toxic texts from clean ones, beyond what chance gives among so many."""
    sizes = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    stems = (texts.mapInArrow(_count_stems, "stem string, clean long, toxic long")
                  .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1) * (clean + 1) / (F.col("clean") + 0.5))
    chance = np.log((toxic + clean) / toxic)
    # Clean texts lack all of them with a probability of exp(-toxic * chance): at most one in a hundred such stems.
    found = (stems.where(F.col("toxic") * chance > np.log(100 * max(1, _MOST_STEMS)))
                  .withColumn("weight", weight).where("weight > 2"))
    return {row.stem: row.weight for row in found.collect()}


def _match(batches: Iterator[pa.RecordBatch], stems: dict[str, float]) -> Iterator[pa.RecordBatch]:
    reader = _Reader(stems)
    for batch in small_batches(batches, "text"):
        found = [reader.matches(text or "") for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))],
                                         [*batch.schema.names, "_matches"])


def _with_matches(docs: DataFrame, stems: dict[str, float]) -> DataFrame:
    schema = T.StructType([*docs.schema.fields, T.StructField("_matches", T.ArrayType(T.DoubleType()))])
    return docs.mapInArrow(partial(_match, stems=stems), schema)


def _fit(matches: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty that keeps separable classes finite."""
    inputs = np.column_stack([np.ones(len(matches)), matches])
    weights, penalty = np.zeros(inputs.shape[1]), np.diag([1e-6] + [0.1] * matches.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - toxic) + penalty @ weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def train_toxicity(labelled: DataFrame, most: int = LEARNED_TEXTS) -> ToxicityModel:
    """Learn insults and match weights from ``text`` and ``toxic`` (0 or 1) of about ``most`` rows.

    Rows are drawn by a hash of their text, so reruns learn the same. Half of them
    teach the insults and the others the weights, as insults always fit the texts
    that they come from. Rows with a null text or label are ignored. Without toxic
    or without clean rows nothing is learned, and every text scores the same.
    """
    texts = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(1, texts.count()))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    texts = texts.where(drawn < int(share * (1 << 20)))
    half = F.pmod(F.xxhash64("text", F.lit("half")), F.lit(2))
    stems = _insults(texts.where(half == 0))
    rows = _with_matches(texts.where(half == 1), stems).select("toxic", "_matches").collect()
    toxic = np.array([row.toxic for row in rows], float)
    if len(rows) == 0 or toxic.min() == toxic.max():
        return ToxicityModel(stems, (-5.0, 0.0) + (0.0,) * len(MATCHES))
    return ToxicityModel(stems, tuple(_fit(np.array([row["_matches"] for row in rows]), toxic).tolist()))


def _score(matches: Column, weights: tuple[float, ...]) -> Column:
    constant, *others = weights
    total = sum((F.get(matches, F.lit(at)) * weight for at, weight in enumerate(others)), F.lit(constant))
    return 1 / (1 + F.exp(-total))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` plus ``score``: how likely ``text`` is toxic, from 0 to 1.

    Null and empty texts have no matches and get the score of a text of no words.
    Texts of any length are read whole, in parts that end at white space; repeated
    rows are scored each, and an empty table stays empty. In scripts without
    spaces, an insult counts where a run of letters begins with it. An earlier
    column ``score`` is replaced; all others stay.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    scored = _with_matches(docs.select(row.alias("row"), "text"), model.stems)
    kept = [F.col(f"row.`{name}`").alias(name) for name in docs.columns if name != "score"]
    return scored.select(*kept, _score(F.col("_matches"), model.weights).alias("score"))
