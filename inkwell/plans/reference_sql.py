"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the input tables registered as views
under their table names.  The test suite runs them and compares the Spark
jobs with them.  Accent folding uses DuckDB's ``strip_accents``, which agrees
with the exact fold on ordinary accented text; doubles are compared with a
tolerance.
"""

from __future__ import annotations

from inkwell.functions.text import STOPWORDS

_STOP = ", ".join(f"'{w}'" for w in STOPWORDS)


def terms_sql(expr: str) -> str:
    """SQL list of the terms of a text expression."""
    return (
        f"list_filter(regexp_extract_all(strip_accents(lower(coalesce(CAST({expr} AS VARCHAR), ''))), "
        f"'[a-z][a-z0-9_]{{2,}}'), lambda x: NOT list_contains([{_STOP}], x))"
    )


def raw_tokens_sql(expr: str) -> str:
    return f"regexp_extract_all(strip_accents(lower(coalesce(CAST({expr} AS VARCHAR), ''))), '[a-z][a-z0-9_]{{2,}}')"


def _article_tf(where: str = "TRUE") -> str:
    """CTEs docs, occ, per_row, tf, n, df over articles rows with id and text."""
    return f"""
docs AS (
  SELECT row_number() OVER () AS rn, CAST(id AS VARCHAR) AS doc_id, title, text
  FROM articles WHERE id IS NOT NULL AND text IS NOT NULL AND ({where})
),
tk AS (SELECT rn, doc_id, {terms_sql('text')} AS t FROM docs),
occ AS (SELECT rn, doc_id, len(t) AS n, unnest(t) AS term FROM tk),
per_row AS (SELECT rn, doc_id, term, count(*)::DOUBLE / any_value(n) AS tf, FROM occ GROUP BY rn, doc_id, term),
tf AS (SELECT term, doc_id, sum(tf) AS tf, count(*) AS rows_with_term FROM per_row GROUP BY term, doc_id),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
"""


def postings_sql(min_df: int = 1, max_df_ratio: float = 0.8, where: str = "TRUE") -> str:
    return f"""
WITH {_article_tf(where)},
kept AS (
  SELECT term, df, ln(((SELECT count(*) FROM docs) + 1)::DOUBLE / (df + 1)) + 1 AS idf FROM df
  WHERE df >= {min_df} AND df <= floor((SELECT count(*) FROM docs) * {max_df_ratio}::DOUBLE)
)
SELECT tf.term, tf.doc_id, tf.tf, kept.idf, tf.tf * kept.idf AS tfidf, substr(tf.term, 1, 1) AS bucket
FROM tf JOIN kept USING (term)
"""


BUILD_INDEX_SQL = postings_sql()

DOCUMENT_FREQUENCY_SQL = f"WITH {_article_tf()} SELECT term, df FROM df"

DF_BAND_SQL = f"""
WITH {_article_tf()}
SELECT term, df, CAST(floor((SELECT count(*) FROM docs) * 0.2::DOUBLE) AS BIGINT) AS max_df,
       df >= 2 AND df <= floor((SELECT count(*) FROM docs) * 0.2::DOUBLE) AS kept
FROM df
"""

IDF_SQL = f"""
WITH {_article_tf()}
SELECT term, df, ln(((SELECT count(*) FROM docs) + 1)::DOUBLE / (df + 1)) + 1 AS idf FROM df
WHERE df >= 1 AND df <= floor((SELECT count(*) FROM docs) * 0.8::DOUBLE)
"""

TF_DUPLICATE_IDS_SQL = f"WITH {_article_tf()} SELECT doc_id, term, tf, rows_with_term FROM tf"

TOP_TERMS_BY_DF_SQL = f"""
WITH {_article_tf()}
SELECT CAST(row_number() OVER (ORDER BY df DESC, term) AS INTEGER) AS rank, term, df,
       df / (SELECT count(*) FROM docs)::DOUBLE AS share
FROM df ORDER BY df DESC, term LIMIT 100
"""

DF_HISTOGRAM_SQL = f"""
WITH {_article_tf()}, h AS (SELECT df, count(*) AS terms FROM df GROUP BY df)
SELECT df, terms, CAST(sum(terms) OVER (ORDER BY df) AS BIGINT) AS cumulative_terms FROM h
"""

BUCKET_COUNTS_SQL = f"""
WITH p AS ({postings_sql()})
SELECT bucket, count(*) AS postings, count(DISTINCT term) AS terms, count(DISTINCT doc_id) AS docs
FROM p GROUP BY bucket
"""

EMPTY_DOCS_SQL = f"""
WITH d AS (
  SELECT CAST(id AS VARCHAR) AS doc_id, len({terms_sql('text')}) AS n
  FROM articles WHERE id IS NOT NULL AND text IS NOT NULL
)
SELECT doc_id, count(*) AS rows FROM d GROUP BY doc_id HAVING max(n) = 0
"""

DOC_METADATA_SQL = """
SELECT CAST(id AS VARCHAR) AS doc_id, title FROM articles WHERE id IS NOT NULL AND text IS NOT NULL
"""

CANONICAL_ARTICLES_SQL = """
SELECT CAST(id AS VARCHAR) AS doc_id, title, text FROM articles WHERE text IS NOT NULL
"""

CANONICAL_PAGES_SQL = """
SELECT CAST(page_id AS VARCHAR) AS doc_id, name AS title, content AS text FROM wiki_pages WHERE content IS NOT NULL
"""

NORMALIZE_TOKENS_SQL = f"""
WITH t AS (SELECT page_id, {raw_tokens_sql('content')} AS tk FROM wiki_pages WHERE content IS NOT NULL)
SELECT page_id, CAST(unnest(range(len(tk))) AS INTEGER) AS pos, unnest(tk) AS token FROM t
"""

TOKENIZE_SQL = f"""
WITH t AS (SELECT page_id, {terms_sql('content')} AS tk FROM wiki_pages WHERE content IS NOT NULL)
SELECT page_id, CAST(unnest(range(len(tk))) AS INTEGER) AS pos, unnest(tk) AS term FROM t
"""

DOC_LENGTH_SQL = f"""
SELECT page_id, CAST(len({terms_sql('content')}) AS BIGINT) AS n_terms FROM wiki_pages WHERE content IS NOT NULL
"""

TERM_COUNTS_SQL = f"""
WITH t AS (SELECT page_id, unnest({terms_sql('content')}) AS term FROM wiki_pages WHERE content IS NOT NULL)
SELECT page_id, term, count(*) AS occurrences FROM t GROUP BY page_id, term
"""

TERM_FREQUENCY_SQL = f"""
WITH l AS (SELECT page_id, {terms_sql('content')} AS tk FROM wiki_pages WHERE content IS NOT NULL),
t AS (SELECT page_id, len(tk) AS n, unnest(tk) AS term FROM l)
SELECT page_id, term, count(*)::DOUBLE / any_value(n) AS tf FROM t GROUP BY page_id, term
"""

MAX_DOCS_INDEX_SQL = f"""
WITH sel AS (
  SELECT id, title, text FROM articles WHERE id IS NOT NULL AND text IS NOT NULL
  ORDER BY CAST(id AS VARCHAR) NULLS FIRST, title NULLS FIRST, text NULLS FIRST LIMIT 200
),
{_article_tf().replace('FROM articles WHERE', 'FROM sel WHERE', 1)},
kept AS (
  SELECT term, df, ln(((SELECT count(*) FROM docs) + 1)::DOUBLE / (df + 1)) + 1 AS idf FROM df
  WHERE df >= 1 AND df <= floor((SELECT count(*) FROM docs) * 0.8::DOUBLE)
)
SELECT tf.term, tf.doc_id, tf.tf, kept.idf, tf.tf * kept.idf AS tfidf, substr(tf.term, 1, 1) AS bucket
FROM tf JOIN kept USING (term)
"""


def search_sql(query: str, top: int = 10, metadata_where: str = "TRUE") -> str:
    """Ranked rows of one query over the article index with min_df 1, ratio 0.8."""
    q = query.replace("'", "''")
    return f"""
WITH p AS ({postings_sql()}),
qt AS (SELECT DISTINCT unnest({terms_sql(f"'{q}'")}) AS term),
s AS (
  SELECT doc_id, sum(tfidf) AS score, list_sort(list(DISTINCT term)) AS matched_terms
  FROM p JOIN qt USING (term) GROUP BY doc_id
),
m AS (
  SELECT CAST(id AS VARCHAR) AS doc_id, title FROM articles
  WHERE id IS NOT NULL AND text IS NOT NULL AND ({metadata_where})
),
j AS (SELECT s.doc_id, s.score, s.matched_terms, m.title FROM s LEFT JOIN m USING (doc_id))
SELECT CAST(row_number() OVER (ORDER BY score DESC, doc_id, title NULLS FIRST) AS INTEGER) AS rank,
       doc_id, score, matched_terms, title
FROM j ORDER BY score DESC, doc_id, title NULLS FIRST LIMIT {int(top)}
"""


SEARCH_INDEX_SQL = search_sql("velorin tamask", 10)
SEARCH_SINGLE_TERM_SQL = search_sql("velorin", 10)
SEARCH_DUPLICATE_IDS_SQL = search_sql("velorin tamask", 50)
SEARCH_NO_MATCH_SQL = search_sql("zqxv zzqq", 10)

SEARCH_STOPWORDS_ONLY_SQL = """
SELECT CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS doc_id, CAST(NULL AS DOUBLE) AS score,
       CAST(NULL AS VARCHAR[]) AS matched_terms, CAST(NULL AS VARCHAR) AS title
WHERE FALSE
"""


def search_batch_sql(default_k: int = 10) -> str:
    """Top-k rows of every logged request over the article index (min_df 1, ratio 0.8)."""
    return f"""
WITH p AS ({postings_sql()}),
m AS (SELECT CAST(id AS VARCHAR) AS doc_id, title FROM articles WHERE id IS NOT NULL AND text IS NOT NULL),
r AS (
  SELECT request_id, query_text AS q, coalesce(top_k, {int(default_k)}) AS k FROM search_requests
  WHERE query_text IS NOT NULL AND coalesce(top_k, {int(default_k)}) > 0
),
qt AS (SELECT DISTINCT q, term FROM (SELECT q, unnest({terms_sql('q')}) AS term FROM (SELECT DISTINCT q FROM r))),
s AS (
  SELECT q, doc_id, sum(tfidf) AS score, list_sort(list(DISTINCT term)) AS matched_terms
  FROM qt JOIN p USING (term) GROUP BY q, doc_id
),
j AS (SELECT s.q, s.doc_id, s.score, s.matched_terms, m.title FROM s LEFT JOIN m USING (doc_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY q ORDER BY score DESC, doc_id, title NULLS FIRST) AS rank FROM j
)
SELECT r.request_id, CAST(ranked.rank AS INTEGER) AS rank, doc_id, score, matched_terms, title
FROM r JOIN ranked USING (q) WHERE ranked.rank <= r.k
"""


SEARCH_BATCH_SQL = search_batch_sql()
