"""DuckDB SQL reference implementations of the licence and quality queries, used by the tests."""

import string

from tillwise.llm import documents, licenses, quality
from tillwise.llm.license_templates import PHRASES, TEMPLATES


def _license_words(text_expr: str) -> str:
    lowercase_expr = f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"regexp_extract_all({lowercase_expr}, '{licenses.WORD}')"


_NUMBERED_CTE = """numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text FROM documents
)"""

LICENSE_SCAN = f"""WITH {_NUMBERED_CTE},
split AS (SELECT n, doc_id, {_license_words("text")} AS words FROM numbered),
phrases(phrase, label) AS (VALUES {", ".join(map(repr, PHRASES.items()))}),
templates(label, family, wording) AS (VALUES {", ".join(repr(tuple(t)) for t in TEMPLATES)}),
onward AS (
    SELECT n, place, list(word) OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS ahead
    FROM (SELECT n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
),
places AS (
    SELECT n, list(place) AS starts, list(label) AS named FROM onward, phrases
    WHERE array_to_string(ahead[:len(string_split(phrase, ' '))], ' ') = phrase GROUP BY n
),
blocks AS (
    SELECT n, row_number() OVER () AS block, {_license_words("line")} AS words
    FROM (SELECT n, unnest(string_split(text, chr(10))) AS line FROM numbered)
),
best AS (
    SELECT n, label, len(list_intersect(words, wanted)) AS overlap, overlap / len(wanted) AS share
    FROM blocks, (SELECT *, list_distinct({_license_words("wording")}) AS wanted FROM templates)
    WHERE 10 * overlap >= 9 * len(wanted)
    QUALIFY row_number() OVER (
        PARTITION BY block, family ORDER BY share DESC, overlap DESC, label DESC
    ) = 1
)
SELECT doc_id, len(words) AS n_words, coalesce(len(starts), 0) AS n_base,
       list_min(starts) AS first_word, list_max(starts) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(named)), ','), '') AS base_labels,
       coalesce(array_to_string(list_sort(list_distinct(list_concat(named, found))), ','), '')
           AS labels,
       if(n_base > 0, 1, coalesce(highest, 0))::DOUBLE AS score
FROM split LEFT JOIN places USING (n)
LEFT JOIN (SELECT n, list(label) AS found, max(share) AS highest FROM best GROUP BY n) USING (n)
"""

QUALITY_RULES = rf"""WITH {_NUMBERED_CTE},
split AS (
    SELECT *, regexp_extract_all(text, '{documents.WORD_PATTERN}') AS words,
           [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '{documents.WORD_PATTERN}')]
               AS lines
    FROM numbered
),
windows AS (
    SELECT n, place, list(word) OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS eight
    FROM (SELECT n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
),
twice AS (FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY n, eight) > 1),
repeats AS (
    SELECT n, count(DISTINCT place + step) AS covered FROM twice, range(8) r(step) GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '{quality.SYMBOL_PATTERN}')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 4 * n_symbols <= n_words AND 2 * n_dup_lines <= len(lines)
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words
           AND 2 * len(regexp_extract_all(text, '\p{{Lu}}')) <= word_chars AS kept
FROM split LEFT JOIN repeats USING (n)
"""
