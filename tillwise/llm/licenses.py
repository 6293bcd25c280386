"""Finding licence notices with an exact set-similarity join, in built-in functions only.

A block of text matches a template if it contains at least ``threshold`` of the template's distinct
words. With both word sets ordered by rising frequency in the corpus, three filters discard most
pairs and lose none (Xiao and others, "Efficient Similarity Joins", 2008):

* length: the block must have as many words as the template needs;
* prefix: they must share one of their first, that is rarest, words;
* position: enough words must remain after the first shared one.

The corpus is read once, into a narrow table of the template words in each block. The templates are
broadcast, so no text is shuffled and a common word makes no hot key.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from tillwise.llm.documents import doc_id, bind_once, whole_text
from tillwise.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from tillwise.sources.workspace import materialise_to_parquet

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The templates' vocabulary is collected and their index is broadcast.
MAX_TEMPLATE_WORDS = 100_000

_INDEX_SCHEMA = (
    "array<struct<token int, words_after int, needed int, template array<int>,"
    " label string, family string>>"
)


class LicenseScan:
    """One pass over a corpus, from which matches and per-document summaries are read.

    Only A-Z are lower-cased. Blocks are what the pattern ``block_break`` separates: lines by
    default, or for instance paragraphs for templates that span lines.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        *,
        threshold: float = 0.9,
        block_break: str = "\n",
    ):
        self._templates = {
            template: set(_split_words(template.text)) for template in templates
        }
        if not 0 < threshold <= 1 or not templates or not all(self._templates.values()):
            raise ValueError(
                "give templates that have words, and a threshold above 0 and up to 1"
            )
        if sum(map(len, self._templates.values())) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"the templates may have {MAX_TEMPLATE_WORDS} words in all"
            )
        self._threshold = Fraction(str(threshold))
        self._vocabulary = sorted(set().union(*self._templates.values()))
        self._scanned = materialise_to_parquet(
            _scan_documents(docs, self._vocabulary, phrases, block_break)
        )

    def matches(self) -> DataFrame:
        """``doc_id``, ``block`` (from 0), ``label`` and ``containment`` of every match."""
        return self._join().select("doc_id", "block", "label", "containment")

    def summary(self) -> DataFrame:
        """One row for each input row.

        ``n_base`` counts the places of the phrases; ``first_word`` and ``last_word`` are their
        smallest and largest start, or null. ``base_labels`` lists the phrases' labels and
        ``labels`` adds each block's best template of each family. ``score`` is 1 with a phrase,
        else the best containment, else 0. A null or empty text has no words and no labels.
        """
        quality = struct("containment", "overlap", "label")
        best = (
            self._join()
            .groupBy("row", "block", "family")
            .agg(F.max(quality).alias("best"))
        )
        found = best.groupBy("row").agg(
            collect_set("best.label").alias("found"),
            F.max("best.containment").alias("highest"),
        )
        labels = array_union("places.label", coalesce("found", array()))
        return self._scanned.join(found, "row", "left").select(
            "doc_id",
            "n_words",
            size("places").cast("long").alias("n_base"),
            array_min("places.word").alias("first_word"),
            array_max("places.word").alias("last_word"),
            array_join(sort_array(array_distinct("places.label")), ",").alias(
                "base_labels"
            ),
            array_join(sort_array(labels), ",").alias("labels"),
            when(size("places") > 0, 1.0)
            .otherwise(zeroifnull("highest"))
            .alias("score"),
        )

    def _join(self) -> DataFrame:
        blocks = self._scanned.select(
            "row", "doc_id", posexplode("blocks").alias("block", "words")
        )
        uses = blocks.select(explode("words").alias("word")).groupBy("word").count()
        frequency = dict(uses.collect())
        # Searched from the front, so common words come first; their tokens are the highest.
        by_use = sorted(self._vocabulary, key=lambda word: -frequency.get(word, 0))
        postings = self._postings(
            {word: -place for place, word in enumerate(by_use, 1)}
        )
        least = min(posting["needed"] for posting in postings)

        order = F.split(lit(" ".join(by_use)), " ")
        tokens = transform(
            "words", lambda word: -array_position(order, word).cast("int")
        )
        prefix = F.slice("tokens", 1, greatest(size("tokens") - least + 1, lit(0)))
        probes = (
            blocks.filter(size("words") >= least)
            .select("row", "doc_id", "block", sort_array(tokens).alias("tokens"))
            .select("*", posexplode(prefix).alias("position", "token"))
        )
        literal = from_json(lit(json.dumps(postings)), _INDEX_SCHEMA)
        index = blocks.sparkSession.range(0, 1, 1, 1).select(inline(literal))
        remaining = F.least(size("tokens") - col("position") - 1, "words_after")
        shared = array_intersect("tokens", "template")
        return (
            probes.join(broadcast(index), "token")
            .filter(
                (size("tokens") >= col("needed")) & (1 + remaining >= col("needed"))
            )
            # A pair that meets on several tokens counts on the first only.
            .filter((get(shared, 0) == col("token")) & (size(shared) >= col("needed")))
            .withColumn("overlap", size(shared))
            .withColumn("containment", col("overlap") / size("template"))
        )

    def _postings(self, token_of: Mapping[str, int]) -> list[dict]:
        """An index entry for each token in the prefix of each template."""
        postings = []
        for (label, family, _), words in self._templates.items():
            tokens = sorted(token_of[word] for word in words)
            needed = math.ceil(self._threshold * len(tokens))
            common = {
                "needed": needed,
                "template": tokens,
                "label": label,
                "family": family,
            }
            for seen, token in enumerate(tokens[: len(tokens) - needed + 1], 1):
                postings.append(
                    {"token": token, "words_after": len(tokens) - seen} | common
                )
        return postings


def _split_words(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _scan_documents(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str], block_break: str
) -> DataFrame:
    """Each row's word count, the places of the phrases and the template words of each block."""

    def template_words(words: Column) -> Column:
        return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    def facts(blocks: Column, words: Column) -> Column:
        none = array().cast("array<struct<word long, label string>>")
        places = [
            _phrase_positions(words, _split_words(phrase), label)
            for phrase, label in phrases.items()
        ]
        return struct(
            size(words).cast("long").alias("n_words"),
            concat(none, *places).alias("places"),
            transform(blocks, template_words).alias("blocks"),
        )

    lowered = translate(whole_text(), string.ascii_uppercase, string.ascii_lowercase)
    texts = F.split(lowered, block_break)
    split = transform(texts, lambda block: regexp_extract_all(block, lit(WORD), 0))
    found = bind_once(
        split,
        lambda blocks: bind_once(flatten(blocks), lambda words: facts(blocks, words)),
    )
    return docs.select(doc_id(), found.alias("found")).select(
        monotonically_increasing_id().alias("row"), "doc_id", "found.*"
    )


def _phrase_positions(words: Column, phrase: list[str], label: str) -> Column:
    """Where the phrase starts. Texts that lack one of its words are not searched."""
    present = [
        array_contains(words, word) for word in sorted(phrase, key=len, reverse=True)
    ]
    starts = F.filter(
        sequence(lit(0), size(words) - 1),
        lambda start: F.slice(words, start + 1, len(phrase)) == lit(phrase),
    )
    named = lit(label).alias("label")
    places = transform(
        starts, lambda start: struct(start.cast("long").alias("word"), named)
    )
    return when(reduce(lambda a, b: a & b, present), places).otherwise(array())
