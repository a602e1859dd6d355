"""DuckDB statements that state what the sharding and batching jobs return."""

_TRAIN = """
SELECT image_id, pixels, label FROM digit_images
WHERE split = 'train' AND label IS NOT NULL AND octet_length(pixels) = 784"""

_SHARDS = f"""
SELECT image_id, CAST(('0x' || substr(md5('shard:' || CAST(image_id AS VARCHAR)), 1, 8))::BIGINT % 4 AS INTEGER) AS shard,
       pixels AS image_raw, CAST(label AS BIGINT) AS label
FROM ({_TRAIN})"""

DIGIT_TRAINING_SHARDS_SQL = _SHARDS

DIGIT_TRAINING_BATCHES_SQL = f"""
WITH e AS (SELECT s.shard, s.image_id, ep.epoch FROM ({_SHARDS}) s, (SELECT unnest([1, 2]) AS epoch) ep),
o AS (SELECT shard, epoch, image_id,
             row_number() OVER (PARTITION BY shard, epoch
                                ORDER BY md5('7:' || CAST(epoch AS VARCHAR) || ':' || CAST(image_id AS VARCHAR)), image_id) - 1 AS position
      FROM e)
SELECT shard, CAST(epoch AS INTEGER) AS epoch, CAST(floor(position / 64) AS INTEGER) AS batch, CAST(position AS BIGINT) AS position, image_id FROM o"""

DIGIT_AUGMENT_ANGLES_SQL = f"""
SELECT image_id, c AS copy,
       CAST(('0x' || substr(md5('7:' || CAST(image_id AS VARCHAR) || ':' || CAST(c AS VARCHAR)), 1, 8))::BIGINT % 91 - 45 AS INTEGER) AS angle,
       label
FROM ({_TRAIN}), (SELECT unnest(range(5)) AS c)"""
