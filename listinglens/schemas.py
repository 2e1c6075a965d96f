"""Fixed schemas of the listing data model."""

from pyspark.sql import types as T

# The six fields of a crawled listing, in publishing order.
LISTING_FIELDS = ["title", "price", "image_urls", "property_info", "description", "id"]

LISTING = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("image_urls", T.ArrayType(T.StringType())),
    T.StructField("property_info", T.MapType(T.StringType(), T.StringType())),
    T.StructField("description", T.StringType()),
    T.StructField("id", T.StringType()),
])

# Raw feed message as landed from the topic.
FEED_MESSAGE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("published_at", T.TimestampType()),
])

# Per-field encoder outputs of the listing vectors.
VECTOR_FIELDS = ["title_vec", "price_vec", "description_vec", "estate_id_vec", "image_vec"]

# Index object as stored in the vector table.
INDEX_COLUMNS = ["object_id", "estate_id", "title", "price", "description",
                 "image_urls", "has_image", "image", "vector"]

PROBE = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

PICK = T.StructType([
    T.StructField("pick_id", T.LongType()),
    T.StructField("probe_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("picked_at", T.TimestampType()),
])

# Default vector dimension of the encoder outputs.
DEFAULT_DIMENSION = 24
