"""DuckDB reference implementations of the corpus queries, where they can be expressed in SQL."""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, line, line_no, trim(line, E' \t\n\f\r' || chr(11)) AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, line_no)
), hosts AS (
    SELECT source, count(*) AS host_pages FROM documents GROUP BY source
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS n_pages FROM lines
), judged AS (
    SELECT counted.*, bare <> '' AND n_pages >= 5 AND n_pages / host_pages > 0.02 AS dropped
    FROM counted JOIN hosts ON counted.source IS NOT DISTINCT FROM hosts.source
), pages AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines
    FROM judged GROUP BY doc_id
)
SELECT doc_id, pages.text, lang, source, n_chars,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN pages USING (doc_id)
"""

# All uncapped sources get the same words per unit of weight: the maximum rate from capping the first k sources, over all k.
MIXTURE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), rates AS (
    SELECT (2 * sum(source_size) OVER uncapped - 0.5 * sum(source_size) OVER ()) / sum(weight) OVER uncapped AS rate
    FROM sources
    WINDOW uncapped AS (ORDER BY source_size / weight ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(rate) FROM rates))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
