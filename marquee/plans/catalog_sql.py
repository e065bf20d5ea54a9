"""Reference SQL (DuckDB dialect) stating what the catalog jobs return.

Tests run these statements over the same tables, registered as views under
their own names, and compare the rows with the Spark jobs. Each statement is
self-contained; the shared pieces below are common table expressions.
"""

from __future__ import annotations

from marquee.plans.sql_text import full_lower

# Well-formed movie lines under the original reading.
PARSED_MOVIES = """
parsed_movies AS (
  SELECT f[1] AS movie_id,
         """ + full_lower("CASE WHEN strpos(f[2], ' (') > 0 THEN substr(f[2], 1, strpos(f[2], ' (') - 1) ELSE f[2] END") + """ AS title,
         CASE WHEN length(split_part(f[2], '(', 2)) > 0
              THEN substr(split_part(f[2], '(', 2), 1, length(split_part(f[2], '(', 2)) - 1) ELSE '' END AS year_raw,
         """ + full_lower("f[3]") + """ AS genres,
         arrived_at
  FROM (SELECT string_split(value, '::') AS f, arrived_at FROM movie_lines)
  WHERE len(f) >= 3 AND strpos(f[2], '(') > 0
),
parsed_movies_y AS (
  SELECT movie_id, title, year_raw,
         CASE WHEN regexp_full_match(year_raw, '[+-]?[0-9]+') THEN TRY_CAST(year_raw AS INTEGER) END AS year,
         genres, arrived_at
  FROM parsed_movies
)"""

# Well-formed movie lines under the corrected reading (trailing four-digit year).
PARSED_MOVIES_CORRECTED = """
parsed_movies_c AS (
  SELECT f[1] AS movie_id,
         """ + full_lower("regexp_extract(f[2], '^(.*?) ?[(]([0-9]{4})[)]$', 1)") + """ AS title,
         regexp_extract(f[2], '^(.*?) ?[(]([0-9]{4})[)]$', 2) AS year_raw,
         CAST(regexp_extract(f[2], '^(.*?) ?[(]([0-9]{4})[)]$', 2) AS INTEGER) AS year,
         """ + full_lower("f[3]") + """ AS genres,
         arrived_at
  FROM (SELECT string_split(value, '::') AS f, arrived_at FROM movie_lines)
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '(.*?) ?[(]([0-9]{4})[)]')
)"""

# Well-formed rating lines.
PARSED_RATINGS = r"""
parsed_ratings AS (
  SELECT f[2] AS movie_id,
         CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS INTEGER) AS rating,
         arrived_at
  FROM (SELECT string_split(value, '::') AS f, arrived_at FROM rating_lines)
  WHERE len(f) >= 3 AND regexp_full_match(f[3], '\s*[+-]?[0-9]+\s*')
)"""


def catalog_cte(movies: str = "parsed_movies_y", name: str = "catalog") -> str:
    """A CTE building the catalog from a parsed-movies CTE and ``parsed_ratings``."""
    return f"""
{name} AS (
  SELECT m.movie_id, m.title, m.year_raw, m.year, m.genres, CAST(t.s AS DOUBLE) / t.c AS avg_rating
  FROM (SELECT movie_id, any_value(title) AS title, any_value(year_raw) AS year_raw, any_value(year) AS year,
               any_value(genres) AS genres
        FROM {movies} GROUP BY movie_id HAVING count(*) = 1) m
  JOIN (SELECT movie_id, sum(rating) AS s, count(*) AS c FROM parsed_ratings GROUP BY movie_id) t
    ON m.movie_id = t.movie_id
)"""


CATALOG_WITH = "WITH " + ",".join([PARSED_MOVIES, PARSED_RATINGS, catalog_cte()])
CATALOG_CORRECTED_WITH = "WITH " + ",".join([PARSED_MOVIES_CORRECTED, PARSED_RATINGS, catalog_cte("parsed_movies_c")])

CATALOG_SQL = CATALOG_WITH + "\nSELECT * FROM catalog"
CATALOG_CORRECTED_SQL = CATALOG_CORRECTED_WITH + "\nSELECT * FROM catalog"

PARSED_MOVIES_SQL = "WITH " + PARSED_MOVIES + """
SELECT movie_id, title, year_raw, year, genres FROM parsed_movies_y"""

PARSED_MOVIES_CORRECTED_SQL = "WITH " + PARSED_MOVIES_CORRECTED + """
SELECT movie_id, title, year_raw, year, genres FROM parsed_movies_c"""

PARSED_RATINGS_SQL = "WITH " + PARSED_RATINGS + "\nSELECT movie_id, rating FROM parsed_ratings"

QUARANTINED_MOVIE_LINES_SQL = r"""
SELECT value, arrived_at,
       CASE WHEN len(string_split(value, '::')) < 3 THEN 'too_few_fields' ELSE 'no_year' END AS reason
FROM movie_lines
WHERE len(string_split(value, '::')) < 3 OR strpos(string_split(value, '::')[2], '(') = 0"""

QUARANTINED_RATING_LINES_SQL = r"""
SELECT value, arrived_at,
       CASE WHEN len(string_split(value, '::')) < 3 THEN 'too_few_fields' ELSE 'bad_rating' END AS reason
FROM rating_lines
WHERE len(string_split(value, '::')) < 3
   OR NOT regexp_full_match(string_split(value, '::')[3], '\s*[+-]?[0-9]+\s*')"""

RATING_TOTALS_SQL = "WITH " + PARSED_RATINGS + """
SELECT movie_id, CAST(sum(rating) AS BIGINT) AS rating_sum, count(*) AS rating_count
FROM parsed_ratings GROUP BY movie_id"""

RATING_MEANS_SQL = "WITH " + PARSED_RATINGS + """
SELECT movie_id, CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating FROM parsed_ratings GROUP BY movie_id"""

REPEATED_MOVIE_IDS_SQL = "WITH " + ",".join([PARSED_MOVIES, PARSED_RATINGS]) + """
SELECT movie_id, count(*) AS n_lines,
       movie_id IN (SELECT movie_id FROM parsed_ratings) AS is_rated
FROM parsed_movies GROUP BY movie_id HAVING count(*) >= 2"""

ORPHAN_RATING_IDS_SQL = "WITH " + ",".join([PARSED_MOVIES, PARSED_RATINGS]) + """
SELECT movie_id, count(*) AS rating_count FROM parsed_ratings
WHERE movie_id NOT IN (SELECT movie_id FROM parsed_movies)
GROUP BY movie_id"""

UNRATED_MOVIES_SQL = "WITH " + ",".join([PARSED_MOVIES, PARSED_RATINGS]) + """
SELECT movie_id, any_value(title) AS title, any_value(year_raw) AS year_raw,
       any_value(CASE WHEN regexp_full_match(year_raw, '[+-]?[0-9]+') THEN TRY_CAST(year_raw AS INTEGER) END) AS year,
       any_value(genres) AS genres
FROM parsed_movies
WHERE movie_id NOT IN (SELECT movie_id FROM parsed_ratings)
GROUP BY movie_id HAVING count(*) = 1"""

REPEATED_RATING_LINES_SQL = """
SELECT value, count(*) AS n_copies, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM rating_lines GROUP BY value HAVING count(*) >= 2"""

INGEST_SUMMARY_SQL = CATALOG_WITH + """,
orphans AS (SELECT movie_id, count(*) AS c FROM parsed_ratings
            WHERE movie_id NOT IN (SELECT movie_id FROM parsed_movies) GROUP BY movie_id)
SELECT (SELECT count(*) FROM movie_lines) AS movie_lines_read,
       (SELECT count(*) FROM movie_lines WHERE len(string_split(value, '::')) < 3
           OR strpos(string_split(value, '::')[2], '(') = 0) AS movie_lines_malformed,
       (SELECT count(*) FROM rating_lines) AS rating_lines_read,
       (SELECT count(*) FROM rating_lines WHERE len(string_split(value, '::')) < 3
           OR NOT regexp_full_match(string_split(value, '::')[3], '\\s*[+-]?[0-9]+\\s*')) AS rating_lines_malformed,
       (SELECT count(*) FROM (SELECT movie_id FROM parsed_movies GROUP BY movie_id HAVING count(*) >= 2)) AS repeated_ids,
       (SELECT count(*) FROM orphans) AS orphan_ids,
       (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM orphans) AS orphan_rating_lines,
       (SELECT count(*) FROM (SELECT movie_id FROM parsed_movies
           WHERE movie_id NOT IN (SELECT movie_id FROM parsed_ratings) GROUP BY movie_id HAVING count(*) = 1)) AS unrated_movies,
       (SELECT count(*) FROM catalog) AS catalog_movies,
       (SELECT count(*) FROM parsed_ratings WHERE movie_id IN (SELECT movie_id FROM catalog)) AS catalog_rating_lines"""


def catalog_as_of_sql(cutoff: str) -> str:
    """The catalog over lines that arrived at or before ``cutoff``."""
    filt = f"arrived_at <= TIMESTAMPTZ '{cutoff}+00'"
    return (
        CATALOG_WITH.replace("FROM movie_lines)", f"FROM movie_lines WHERE {filt})").replace(
            "FROM rating_lines)", f"FROM rating_lines WHERE {filt})"
        )
        + "\nSELECT * FROM catalog"
    )


YEAR_PARSE_DIFFERENCES_SQL = "WITH " + ",".join(
    [PARSED_MOVIES, PARSED_MOVIES_CORRECTED, PARSED_RATINGS, catalog_cte("parsed_movies_y", "a"), catalog_cte("parsed_movies_c", "b")]
) + """
SELECT coalesce(a.movie_id, b.movie_id) AS movie_id,
       a.title AS original_title, a.year_raw AS original_year_raw,
       b.title AS corrected_title, b.year_raw AS corrected_year_raw
FROM a FULL OUTER JOIN b ON a.movie_id = b.movie_id
WHERE a.movie_id IS NULL OR b.movie_id IS NULL
   OR a.title IS DISTINCT FROM b.title OR a.year_raw IS DISTINCT FROM b.year_raw"""


def catalog_changes_sql(c1: str, c2: str) -> str:
    """Changes between the catalogs at two cutoffs."""
    return f"""
WITH c1 AS ({catalog_as_of_sql(c1)}), c2 AS ({catalog_as_of_sql(c2)})
SELECT coalesce(c1.movie_id, c2.movie_id) AS movie_id,
       CASE WHEN c1.movie_id IS NULL THEN 'added' WHEN c2.movie_id IS NULL THEN 'removed' ELSE 'updated' END AS change,
       c1.avg_rating AS old_avg_rating, c2.avg_rating AS new_avg_rating
FROM c1 FULL OUTER JOIN c2 ON c1.movie_id = c2.movie_id
WHERE c1.movie_id IS NULL OR c2.movie_id IS NULL
   OR c1.title IS DISTINCT FROM c2.title OR c1.year_raw IS DISTINCT FROM c2.year_raw
   OR c1.year IS DISTINCT FROM c2.year OR c1.genres IS DISTINCT FROM c2.genres
   OR c1.avg_rating IS DISTINCT FROM c2.avg_rating"""
