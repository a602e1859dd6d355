"""DuckDB statements that state what the co-purchase jobs return."""

_EDGES = r"""
SELECT TRY_CAST(regexp_extract(line, '^([0-9]+)\t([0-9]+)\r?$', 1) AS BIGINT) AS prod_i,
       TRY_CAST(regexp_extract(line, '^([0-9]+)\t([0-9]+)\r?$', 2) AS BIGINT) AS prod_j, 1.0::DOUBLE AS x_ij
FROM copurchase_lines WHERE regexp_matches(line, '^([0-9]+)\t([0-9]+)\r?$') AND NOT starts_with(line, '#')"""

COPURCHASE_EDGES_SQL = _EDGES

COPURCHASE_DIMENSION_SQL = f"""
SELECT greatest(MAX(prod_i), MAX(prod_j)) + 1 AS dimension, COUNT(*) AS edges FROM ({_EDGES})"""

COPURCHASE_RECOMMEND_SQL = f"""
WITH pairs AS (SELECT least(prod_i, prod_j) AS a, greatest(prod_i, prod_j) AS b, COUNT(*) AS times
               FROM ({_EDGES}) WHERE prod_i != prod_j GROUP BY 1, 2),
both_ways AS (SELECT a AS product, b AS recommended, times FROM pairs UNION ALL SELECT b, a, times FROM pairs),
degree AS (SELECT product, SUM(times) AS d FROM both_ways GROUP BY 1),
scored AS (SELECT w.*, w.times / (x.d + y.d - w.times) AS score
           FROM both_ways w JOIN degree x ON x.product = w.product JOIN degree y ON y.product = w.recommended)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY score DESC, recommended) AS rank, recommended, times, score
FROM scored QUALIFY rank <= 10"""
