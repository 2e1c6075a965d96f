"""Decoding feed messages and the feed reports."""

from listinglens.operators import messages

ROWS = [
    (0, b'{"id": 7, "price": 12.5, "x": 1, "title": "t"}'),
    (1, b"{}"),
    (2, b"oops"),
    (3, None),
    (4, b'\xff\xfe{"id": "a"}'),
    (5, b"[1, 2]"),
    (6, b'{"id": " HN5 ", "title": {"a": 1}, "image_urls": ["u", null], "description": [1]}'),
    (7, b'{"id": "HN6", "image_urls": "not a list", "property_info": {"k": "v"}}'),
]


def _decode(spark):
    df = spark.createDataFrame(ROWS, "msg_offset long, value binary")
    return {r.msg_offset: r for r in messages.decode_messages(df).collect()}


def test_status_and_fields(spark):
    out = _decode(spark)
    assert [out[i].status for i in range(8)] == [
        "ok", "missing_id", "malformed", "malformed", "malformed", "malformed", "ok", "ok"]
    assert (out[0].id, out[0].price, out[0].title) == ("7", "12.5", "t")
    assert out[6].id == " HN5 " and out[6].title is None and out[6].description is None
    assert out[6].image_urls == ["u", None]
    assert out[7].image_urls is None and out[7].property_info == {"k": "v"}
    assert out[1].title is None and out[2].id is None


def test_only_whole_objects_are_listings(spark):
    texts = ['{"id":"a"} oops', '{"id":"a"},{"id":"b"}', '{"id":"a"}]} oops', "{'id':'a'}", '{"id":01}',
             '{"id":NaN}', '{1 :2,"id":"a"}', '{"id":"a",}', '{"id":"a","title":tru}', '"{"', "",
             '{"id":"a"}],"x":[', '{"id":"a"},"x":{}', '{"id":"a"}],"value":["{}', ' {"id":"a"}\n']
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "msg_offset long, value binary")
    out = {r.msg_offset: r.status for r in messages.decode_messages(df).collect()}
    assert [out[i] for i in range(len(texts))] == ["malformed"] * (len(texts) - 1) + ["ok"]


def test_repeated_keys_and_number_text(spark):
    rows = [(0, b'{"id":"a","id":"b","price":12.50,"title":"a: 12.50, \\" 7, {","image_urls":[1.0],'
                b'"property_info":{"k":1,"k":1200.0,"z":null}}'),
            (1, b'{"id":1e3,"price":-0.0,"title":{"k":1,"k":2},"description":true}')]
    decoded = messages.decode_messages(spark.createDataFrame(rows, "msg_offset long, value binary"))
    a, b = decoded.orderBy("msg_offset").collect()
    assert (a.status, a.id, a.price, a.title) == ("ok", "b", "12.50", 'a: 12.50, " 7, {')
    assert a.image_urls == ["1.0"] and a.property_info == {"k": "1200.0", "z": None}
    assert decoded.where("map_contains_key(property_info, 'k')").selectExpr(
        "size(property_info) n", "property_info['k'] k").first() == (2, "1200.0")
    assert (b.status, b.id, b.price, b.title, b.description) == ("ok", "1e3", "-0.0", None, "true")


def test_long_text_is_decoded(spark):
    text = '\\" 1, ' * 200_000
    df = spark.createDataFrame([(0, ('{"id":7,"title":"%s"}' % text).encode())], "msg_offset long, value binary")
    row = messages.decode_messages(df).first()
    assert row.status == "ok" and row.id == "7" and row.title == '" 1, ' * 200_000


def test_rejects_and_dedupe(spark):
    feed = spark.createDataFrame(
        [(1, 0, None, b"{}", None), (1, 0, None, b"{}", None), (2, 0, None, b'{"id":"a"}', None)],
        "msg_offset long, topic_partition int, msg_key binary, value binary, published_at timestamp")
    deduped = {r.msg_offset: r.copies for r in messages.dedupe_landed_messages(feed).collect()}
    assert deduped == {1: 2, 2: 1}
    decoded = messages.decode_messages(messages.distinct_messages(feed))
    rejects = messages.feed_rejects(decoded).collect()
    assert [(r.msg_offset, r.reason, bytes(r.raw)) for r in rejects] == [(1, "missing_id", b"{}")]


def test_key_consistency(spark):
    feed = spark.createDataFrame(
        [(1, None, b'{"id":"HN5"}'), (2, b"HN5", b'{"id":"HN5"}'), (3, b"HN5", b'{"id":" HN5 "}')],
        "msg_offset long, msg_key binary, value binary")
    out = messages.feed_key_consistency(messages.decode_messages(feed))
    assert {r.msg_offset: r.verdict for r in out.collect()} == {1: "keyless", 2: "match", 3: "mismatch"}


def test_publish_history_late(spark):
    from datetime import datetime

    feed = spark.createDataFrame(
        [(1, b'{"id":"a","price":"1"}', datetime(2026, 3, 2)),
         (2, b'{"id":"a","price":"2"}', datetime(2026, 3, 1)),
         (3, b'oops', datetime(2026, 3, 5)),
         (4, b'{"id":"b"}', datetime(2026, 3, 4))],
        "msg_offset long, value binary, published_at timestamp")
    decoded = messages.decode_messages(feed)
    out = {r.id: r for r in messages.listing_publish_history(feed, decoded).collect()}
    assert (out["a"].messages, out["a"].prices, out["a"].late) == (2, 2, 1)
    assert out["b"].late == 1
    assert abs(out["a"].share - 2 / 3) < 1e-12


def test_price_changes_match_brute_force(spark, sf001):
    from listinglens.plans import common

    ok = common.ok_messages(spark, sf001).select("id", "msg_offset", "price")
    rows = sorted((r.id, r.msg_offset, r.price) for r in ok.collect())
    expected = set()
    for (pid, poff, pprice), (cid, coff, cprice) in zip(rows, rows[1:]):
        if pid == cid and pprice != cprice:
            expected.add((cid, coff, cprice, poff, pprice))
    for size in (16, 1 << 20):
        got = {tuple(r) for r in messages.listing_price_changes(ok, range_size=size).collect()}
        assert got == expected
    assert expected
