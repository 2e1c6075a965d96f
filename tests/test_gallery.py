"""Gallery selection, the picture store and its audits."""

from pyspark.sql import functions as F

from listinglens.operators import images

PNG = bytes.fromhex("89504E470D0A1A0A") + b"rest"
JPEG = bytes.fromhex("FFD8FFE0") + b"rest"


def _pictures(spark, good_urls):
    rows = [(u, 1, None, bytearray(PNG)) for u in good_urls]
    return spark.createDataFrame(rows, "url string, fetch_id long, format string, content binary")


def _listings(spark, rows):
    return spark.createDataFrame(rows, "msg_offset long, status string, id string, image_urls array<string>")


def test_picture_formats(spark):
    from listinglens.functions.binary import picture_format

    bodies = [bytes.fromhex("89504E470D0A1A0A00"), bytes.fromhex("FFD8FF00"), b"GIF89a..", b"GIF87a..",
              b"RIFF\x00\x00\x00\x00WEBPVP8", b"RIFF\x00\x00\x00\x00WAVE", b"<html>", None]
    df = spark.createDataFrame([(i, bytearray(b) if b else None) for i, b in enumerate(bodies)], "i int, c binary")
    got = [r.f for r in df.select("i", picture_format(F.col("c")).alias("f")).orderBy("i").collect()]
    assert got == ["png", "jpeg", "gif", "gif", "webp", None, None, None]


def test_latest_attempt_wins(spark):
    from datetime import datetime

    fetches = spark.createDataFrame(
        [(1, "u", datetime(2026, 3, 1), 503, bytearray(b"<html>")),
         (2, "u", datetime(2026, 3, 2), 200, bytearray(PNG)),
         (3, "v", datetime(2026, 3, 2), 200, bytearray(JPEG)),
         (4, "v", datetime(2026, 3, 2), None, None)],
        "fetch_id long, url string, fetched_at timestamp, http_status int, content binary")
    out = {r.url: (r.fetch_id, r.format, r.attempts) for r in images.fetch_images(fetches).collect()}
    assert out == {"u": (2, "png", 2), "v": (4, None, 2)}
    health = {r.outcome: (r.urls, r.retried, r.recovered) for r in images.picture_fetch_health(fetches).collect()}
    assert health == {"png": (1, 1, 1), "timeout": (1, 1, 0)}


def test_a_codec_converts_and_unreadable_pictures_become_null(spark):
    def codec(body, target):
        if body == b"broken":
            raise ValueError("not a picture")
        return target.encode() + b":" + body

    rows = spark.createDataFrame([(1, b"a"), (2, b"broken"), (3, None)], "n int, body binary")
    got = {r.n: r.body and bytes(r.body) for r in images.transcode_images(rows, "body", "png", codec=codec).collect()}
    assert got == {1: b"png:a", 2: None, 3: None}
    assert images.transcode_images(rows, "body").exceptAll(rows).isEmpty()
