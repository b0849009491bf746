"""Reference implementations of some of the `queries`, in DuckDB SQL.

They use brute-force comparison, with no hashing or pruning. The tests validate the Spark queries against them.
"""

from string import ascii_lowercase, ascii_uppercase

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _build_words_sql(table: str, key: str, pattern: str) -> str:
    """Build SQL that returns one row per ``word``, with its 1-based ``place``, ``text_number`` and ``n_words``."""
    lowercased = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"""
    SELECT {key}, text_number, len(words) AS n_words, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place
    FROM (
        SELECT {key}, row_number() OVER () AS text_number, regexp_extract_all({lowercased}, '{pattern}') AS words
        FROM {table}
    )"""


NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE words AS ({_build_words_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN)}),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT own, other
    FROM shared JOIN sizes a ON a.doc_id = own JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON own = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT a.vec_id AS own, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
),
reached AS (
    SELECT vec_id, vec_id AS member FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links ON own = member
),
counts AS (SELECT vec_id, count(other) AS n_links FROM embeddings LEFT JOIN links ON own = vec_id GROUP BY ALL)
SELECT vec_id, n_links, min(member) AS component_id, vec_id = min(member) AS kept
FROM counts JOIN reached USING (vec_id)
GROUP BY vec_id, n_links
"""

BENCHMARK_CONTAMINATION = f"""
WITH words AS MATERIALIZED ({_build_words_sql("documents", "doc_id", _ALPHANUMERIC_PATTERN)}),
item_words AS ({_build_words_sql("benchmark", "item_id", _ALPHANUMERIC_PATTERN)}),
item_windows AS MATERIALIZED (
    SELECT DISTINCT item_id::VARCHAR AS item, least(n_words, 13) AS size, string_agg(word, ' ') OVER ahead AS phrase
    FROM item_words
    WINDOW ahead AS (PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY place <= greatest(n_words - 12, 1)
),
stretches AS (
    SELECT doc_id, place, size, string_agg(word, ' ') OVER ahead AS phrase
    FROM words, (SELECT DISTINCT size FROM item_windows)
    WINDOW ahead AS (PARTITION BY doc_id, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item, unnest(range(place, place + size)) AS hit
        FROM stretches JOIN item_windows USING (size, phrase)
    )
    GROUP BY doc_id
),
lengths AS (SELECT doc_id, count(word) AS n_words FROM documents LEFT JOIN words USING (doc_id) GROUP BY ALL)
SELECT
    doc_id,
    n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM lengths LEFT JOIN hits USING (doc_id)
"""

# Checking runs of up to three lines is enough: a longer duplicate run is covered by its duplicate three-line runs.
DOCUMENTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
visible AS (
    SELECT doc_id, number, content, lead(number) OVER (PARTITION BY doc_id ORDER BY number) AS next_number
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines)
    WHERE content != ''
),
runs AS (
    SELECT doc_id, number, list(number) OVER ahead AS numbers, string_agg(content, chr(10)) OVER ahead AS run
    FROM visible, range(1, 4) AS sizes(size)
    WINDOW ahead AS (PARTITION BY doc_id, size ORDER BY number ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = size
),
later_copies AS (
    SELECT doc_id, numbers
    FROM runs
    WHERE len(numbers) = 3 OR length(run) + 1 >= 100
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
),
copied AS (SELECT DISTINCT doc_id, unnest(numbers) AS number FROM later_copies),
deleted AS (
    SELECT own.doc_id, unnest(range(own.number, coalesce(next.number, own.number + 1))) AS number, true AS gone
    FROM copied own
    JOIN visible ON (visible.doc_id, visible.number) = (own.doc_id, own.number)
    LEFT JOIN copied next ON next.doc_id = own.doc_id AND next.number = next_number
)
SELECT
    doc_id,
    CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') END
        AS text,
    count(gone) AS n_lines_deleted
FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id) LEFT JOIN deleted USING (doc_id, number)
GROUP BY doc_id
"""
