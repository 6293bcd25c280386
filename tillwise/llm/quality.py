"""Quality rules, run as a cascade that stops at the first rejection, in built-in functions only.

Each rule is timed and tried on a sample. The rule that rejects most documents for its cost goes
first, then the best on the documents that are left, and so on. The order decides how much work is
done and which rule is named, never whether a document is kept. Nothing is shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    reflect,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillwise.llm.documents import WORD_PATTERN, doc_id, bind_once, whole_text

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8


class Rule(NamedTuple):
    """``rejects`` turns the ``measures`` of a document into a condition; null counts as false."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


class RuleEstimate(NamedTuple):
    """A rule's mean time for a document, and the share it rejects of those that reach it."""

    rule: Rule
    nanoseconds: float
    rejection_rate: float


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 20)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"])
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule("duplicate_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule(
        "word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(2, 20),
    ),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
)


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What rules may look at. A measure costs nothing until a rule that uses it is reached.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line. ``n_repeat_words``
    counts the words in windows of ``WINDOW_WORDS`` that the text has twice or more.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": bind_once(
            lines, lambda found: size(found) - size(array_distinct(found))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {"text": text, "words": words} | {
        n: count.cast("long") for n, count in counts.items()
    }


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> list[RuleEstimate]:
    """The rules in the order to run them, judged on about ``sample_rows`` documents."""

    def trial(found: Mapping[str, Column]) -> Column:
        steps = [_nano_time()]
        for rule in rules:
            steps += [when(rule.rejects(found), 1).otherwise(0), _nano_time()]
        return array(*steps)

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    trials = [
        row.result
        for row in _evaluate_on_measures(sample, trial).select("result").collect()
    ]
    costs, rejected = {}, {}
    for index, rule in enumerate(rules):
        spent = sum(steps[2 * index + 2] - steps[2 * index] for steps in trials)
        costs[rule] = max(spent / max(len(trials), 1), 1.0)
        rejected[rule] = {
            row for row, steps in enumerate(trials) if steps[2 * index + 1]
        }

    estimates, left = [], set(range(len(trials)))
    while costs:
        best = max(
            costs,
            key=lambda rule: (len(rejected[rule] & left) / costs[rule], -costs[rule]),
        )
        rate = len(rejected[best] & left) / max(len(left), 1)
        estimates.append(RuleEstimate(best, costs.pop(best), rate))
        left -= rejected[best]
    return estimates


def evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """``doc_id``, the measures named in ``report``, ``rejected_by`` and ``kept`` of every row.

    Reported measures are computed for all rows, once, and the cascade reuses them. A null or empty
    text measures 0 throughout, and the standard rules reject it.
    """
    ordered = [estimate.rule for estimate in estimate_rules(docs, rules)]

    def verdict(found: Mapping[str, Column]) -> Column:
        def with_rule(known: Column) -> Column:
            reused = found | {name: known[name] for name in report}
            return known.withField("rejected_by", _first_rejection(ordered, reused))

        return bind_once(
            struct(*(found[name].alias(name) for name in report)), with_rule
        )

    judged = _evaluate_on_measures(docs.select(doc_id(), "text"), verdict).select(
        "row.doc_id", "result.*"
    )
    return judged.withColumn("kept", col("rejected_by").isNull())


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows that no rule rejects, with all their columns."""
    ordered = [estimate.rule for estimate in estimate_rules(docs, rules)]
    judged = _evaluate_on_measures(docs, lambda found: _first_rejection(ordered, found))
    return judged.filter(col("result").isNull()).select("row.*")


def _evaluate_on_measures(
    docs: DataFrame, body: Callable[[Mapping[str, Column]], Column]
) -> DataFrame:
    """Each ``row`` with the ``result`` of ``body`` on its measures. A text is split only once."""
    result = bind_once(
        whole_text(),
        lambda text: bind_once(
            _split_words(text), lambda words: body(measures(text, words))
        ),
    )
    return docs.select(struct("*").alias("row"), result.alias("result"))


def _split_words(text: Column) -> Column:
    """The matches of ``WORD``. Splitting at spaces is twice as fast as extracting them."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _first_rejection(rules: Sequence[Rule], found: Mapping[str, Column]) -> Column:
    """``coalesce`` evaluates its arguments in order, and none after the first with a value."""
    names = [when(rule.rejects(found), rule.name) for rule in rules]
    return coalesce(*names, lit(None).cast("string"))


def _nano_time() -> Column:
    return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Only a text in which two windows hash alike has its windows built, sorted and compared."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (before["window"] == entry["window"]) | (
                after["window"] == entry["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def until_next(start: Column, place: Column) -> Column:
            return least(get(starts, place + 1) - start, lit(WINDOW_WORDS))

        return aggregate(transform(starts, until_next), lit(0), lambda a, b: a + b)

    def window_at(start: Column) -> Column:
        window = concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return struct(window.alias("window"), start.alias("start"))

    windows = transform(sequence(lit(1), size(words) - WINDOW_WORDS + 1), window_at)
    may_repeat = size(array_distinct(_window_hashes(words))) < size(words)
    count = bind_once(bind_once(sort_array(windows), repeated_starts), covered)
    return when((size(words) > WINDOW_WORDS) & may_repeat, count).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """A hash of the window at each word, from hashes of spans that double in length."""

    def extend(step: int) -> Callable[[Column], Column]:
        return lambda spans: zip_with(
            spans, F.slice(spans, step + 1, size(spans)), lambda a, b: xxhash64(a, b)
        )

    hashes = transform(words, lambda word: xxhash64(word))
    span = 1
    while step := min(span, WINDOW_WORDS - span):
        hashes = bind_once(hashes, extend(step))
        span = span + step
    return hashes
