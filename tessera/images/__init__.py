"""Image records, pixel decoding, augmentation, sharding and batching."""
