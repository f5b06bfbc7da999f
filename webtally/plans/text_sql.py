"""SQL (DuckDB dialect) stating the results of the text hash classes, over the view `sentences`.

The class is the last hex digit of the MD5 digest modulo 4 (four divides
sixteen, so the rest of the digest cannot change the remainder).
"""

_LABELLED = """labelled AS (
  SELECT sentence_id, text,
         CAST((strpos('0123456789abcdef', right(md5(text), 1)) - 1) % 4 AS INTEGER) AS label,
         CASE WHEN text IS NULL THEN 'missing_text' END AS error
  FROM (SELECT DISTINCT sentence_id, text FROM sentences))"""

TEXT_HASH_CLASSES_SQL = f"WITH {_LABELLED} SELECT sentence_id, label, error FROM labelled"

TEXT_CLASS_COUNTS_SQL = f"""WITH {_LABELLED}
SELECT label, COUNT(DISTINCT sentence_id) AS submissions, COUNT(DISTINCT text) AS distinct_texts
FROM labelled GROUP BY label"""
