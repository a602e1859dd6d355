"""DuckDB statements that state what the digit and matrix jobs return."""


# Unsigned byte values of ``pixels`` as a list, via the hex text of the blob.
_VALUES = "list_transform(range(octet_length(pixels)), lambda i: ('0x' || substr(hex(pixels), 2 * i + 1, 2))::INTEGER / 255.0)"

DIGIT_IMAGES_PACK_SQL = """
SELECT image_id, {'origin': 'digit_images/' || CAST(image_id AS VARCHAR), 'height': height, 'width': width,
                  'nChannels': 1, 'mode': 0, 'data': pixels} AS image, label
FROM digit_images WHERE octet_length(pixels) = height * width AND label IS NOT NULL"""

DIGIT_TENSORS_SQL = f"""
SELECT image_id, split, {_VALUES} AS pixels,
       CASE WHEN label IS NOT NULL THEN list_transform(range(10), lambda i: CASE WHEN i = label THEN 1.0 ELSE 0.0 END) END AS one_hot
FROM digit_images WHERE octet_length(pixels) = height * width"""

DIGIT_BINARIZE_SQL = f"""
SELECT image_id, list_transform({_VALUES}, lambda v: CASE WHEN v > 0.1 THEN 1.0 ELSE 0.0 END) AS features
FROM digit_images WHERE octet_length(pixels) = height * width"""

DIGIT_LIBSVM_ROUNDTRIP_SQL = f"""
WITH v AS (SELECT CAST(label AS DOUBLE) AS label, {_VALUES} AS vals FROM digit_images
           WHERE label IS NOT NULL AND octet_length(pixels) = 784)
SELECT label,
       list_transform(list_filter(range(784), lambda i: vals[i + 1] <> 0), lambda i: CAST(i AS INTEGER)) AS indices,
       list_filter(vals, lambda x: x <> 0) AS values
FROM v"""

_MATRIX = f"""
SELECT CAST(row_number() OVER (ORDER BY image_id) - 1 AS BIGINT) AS row_id, image_id, {_VALUES} AS vals
FROM digit_images WHERE octet_length(pixels) = 784"""

PIXEL_MATRIX_READ_SQL = f"SELECT row_id, vals AS values FROM ({_MATRIX})"

MATRIX_WRITE_CELLS_SQL = f"""
SELECT row_id + 1 AS i, CAST(j AS BIGINT) AS j, v AS value
FROM (SELECT row_id, unnest(range(1, 785)) AS j, unnest(vals) AS v FROM ({_MATRIX})) WHERE v <> 0"""

RANDOM_MATRIX_SQL = """
SELECT r AS row_id,
       list_transform(range(10), lambda c: ('0x' || substr(md5('7:' || CAST(r AS VARCHAR) || ':' || CAST(c AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) AS values
FROM range((SELECT COUNT(*) FROM digit_images)) t(r)"""

MATRIX_MULTIPLY_SQL = f"""
SELECT row_id, list_sum(list_transform(range(784), lambda j: vals[j + 1] * (j + 1) / 784.0)) AS y FROM ({_MATRIX})"""

MATRIX_ROW_SUMS_SQL = f"SELECT row_id, list_sum(vals) AS total FROM ({_MATRIX})"

MATRIX_RELU_SQL = f"SELECT row_id, list_transform(vals, lambda x: greatest(x - 0.5, 0.0)) AS values FROM ({_MATRIX})"

MATRIX_COUNT_EQUAL_SQL = f"SELECT CAST(COUNT(*) * 784 AS BIGINT) AS equal_cells, CAST(COUNT(*) * 784 AS BIGINT) AS total_cells FROM ({_MATRIX})"

MATRIX_AXPY_SQL = f"""
SELECT row_id, list_transform(range(784), lambda j: 0.5 * vals[j + 1] + CASE WHEN vals[j + 1] > 0.1 THEN 1.0 ELSE 0.0 END) AS values
FROM ({_MATRIX})"""

MATRIX_SHAPE_SQL = """
SELECT COUNT(*) AS rows, 784 AS cols, COUNT(*) FILTER (WHERE octet_length(pixels) <> height * width) AS ragged_rows,
       CAST(MIN(octet_length(pixels)) AS INTEGER) AS min_len, CAST(MAX(octet_length(pixels)) AS INTEGER) AS max_len
FROM digit_images"""
