"""Literal cases for the per-line stages: request, parameters, decoding, JSON, time, address."""

import json
import random

from pyspark.sql import functions as F

from beaconflow.functions import (
    deobfuscate,
    deobfuscate_sql,
    ip_octets_to_number,
    param_value,
    params_valid,
    strip_query,
    request_joined,
    request_split,
    resolve_field,
    time_parts,
    url_decode,
    url_decode_sql,
    with_json_object,
)


def _one(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn("s")).collect()]


def test_request_needs_leading_ip(spark):
    # Made-up access-log lines for the test, some deliberately malformed.
    lines = [
        '1.2.3.4 - - [x] "GET /logger.php?a=1 HTTP/1.1" 200',
        'x 1.2.3.4 - - [x] "GET /logger.php?a=1 HTTP/1.1" 200',
        '1.2.3.4 "GET /loggerXphp?q=2 HTTP/1.1"',
        '1.2.3.4 "GET /logger.php?q=3 http/1.1"',
        None,
    ]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    df = df.withColumn("j", request_joined("line"))
    m, ip, q = request_split("line", "j")
    got = [tuple(r) for r in df.select(m, ip, q).collect()]
    assert got == [(True, "1.2.3.4", "a=1"), (False, None, None), (True, "1.2.3.4", "q=2"),
                   (False, None, None), (False, None, None)]


def test_params_validity_and_last_wins(spark):
    # Made-up query strings, several deliberately malformed.
    cases = {"a=1&a=2": (True, "2"), "a=1=2": (True, "1"), "a==b": (True, ""), "a=1&&": (True, "1"),
             "a": (False, None), "a=": (False, None), "a==": (False, None), "a=1&&b=2": (False, None),
             "": (False, None), "&&&": (False, None), "=x&a=3": (True, "3"), "xa=1&b=2": (True, None),
             "b=1&a=2&": (True, "2"), "a=1&b": (False, None), "a.b=1&a=4": (True, "4")}
    df = spark.createDataFrame([(k,) for k in cases], "q string").withColumn("p", strip_query("q"))
    rows = df.select("q", params_valid("p").alias("ok"), param_value("p", "a").alias("a")).collect()
    for r in rows:
        ok, a = cases[r["q"]]
        assert r["ok"] == ok, r
        if ok:
            assert r["a"] == a, r


def test_url_decode_and_bad_escape(spark):
    # Made-up encoded text, including deliberately bad escapes.
    assert _one(spark, ["a+b%20c", "%zz", "%E4%B8%AD", "%+1", "%2"], url_decode) == ["a b c", None, "中", None, None]


def test_substitution_vectors(spark):
    got = _one(spark, ["DBDH-CC-BD%20BJLCGLBK", "%7B_cynl%22vq_L_-_%7D", "9vgr%20TVK", "%E4%B8%AD",
                       "DBCH-CB-EC%20CILBELBH", "%7B_hfre%22vq_L_-_%7D", "V%3DT%3D%205TI"],
               lambda c: deobfuscate(url_decode_sql(c)))
    assert got == ["2026-11-02 08:15:09", '{"play_id":"-"}', "Kite TV9", "中",
                   "2016-10-31 17:03:06", '{"user_id":"-"}', "VOTO GT7"]


def test_substitution_is_its_own_inverse(spark):
    text = 'printable !"#$%&()*+,-./0123456789:;<=>?@AZ[\\]^_`az{|}~ 中文'
    assert _one(spark, [text], lambda c: deobfuscate(deobfuscate_sql(c))) == [text]


def test_json_object_map(spark):
    # Made-up payload texts, including deliberately broken JSON.
    texts = ['{"a":"1","a":"2"}', "{bad", "[1]", ' {"x":1.50, n:3, "nul":null} ', '{"a":1} trailing', ""]
    df = with_json_object(spark.createDataFrame([(t,) for t in texts], "s string"), "m", "s")
    got = [r["m"] for r in df.collect()]
    assert got[0] == {"a": "2"}
    assert got[1] is None and got[2] is None and got[4] is None and got[5] is None
    assert got[3] == {"x": "1.5", "n": "3", "nul": None}


def test_only_one_json_object_is_accepted(spark):
    # Made-up texts put together from pieces of JSON, most of them broken on purpose.
    r, pieces = random.Random(4), ['{"itime":"x"}', '{"b":1}', ",", "}", "{", "]", "[", '"p":', '{"end":7}', " ", "1"]
    texts = ['{"itime":"x"},"p":{"b":1}', '{"itime":"x"}},{"o":{"b":1}', '{"a":1}],[{"b":2}']
    texts += ['{"itime":"x"}' + "".join(r.choices(pieces, k=r.randrange(6))) for _ in range(600)]
    texts += ['{"value":' + "".join(r.choices(pieces, k=3)) + "}" for _ in range(600)]

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    df = with_json_object(spark.createDataFrame([(t,) for t in texts], "s string"), "m", "s")
    wrong = [row["s"] for row in df.collect() if (row["m"] is not None) != is_object(row["s"])]
    assert not wrong and 0 < sum(map(is_object, texts)) < len(texts)


def test_resolve_field_two_levels(spark):
    # Made-up payloads for the lookup rules.
    payloads = ['{"k":"-","value":{"k":"2"}}', '{"k":"","value":{"k":"2"}}', '{"k":null,"value":{"k":"2"}}',
                '{"value":"{\\"k\\":\\"2\\"}"}', '{"value":"text"}', '{"K":"1"}']
    df = with_json_object(spark.createDataFrame([(p,) for p in payloads], "s string"), "top", "s")
    df = with_json_object(df, "nested", "top['value']")
    got = [r[0] for r in df.select(F.coalesce(resolve_field("top", "nested", "k"), F.lit("-"))).collect()]
    assert got == ["-", "", "2", "2", "-", "-"]


def test_time_parts(spark):
    df = spark.createDataFrame([("2018-09-16 03:04:36",), ("2018-09-16 13:",), ("2018-09-16T13:34:36",), ("",)],
                               "s string")
    dt, h, m = time_parts("s")
    assert [tuple(r) for r in df.select(dt, h, m).collect()] == [
        ("2018-09-16", "03", "04"), ("2018-09-16", "13", "-"), ("2018-09-16T13:34:36", "-", "-"), ("", "-", "-")]


def test_ip_to_number(spark):
    # Made-up addresses, one with a deliberately overflowing octet.
    df = spark.createDataFrame([("123.126.114.194",), ("255.255.255.255",), ("1.1.1.256",),
                                ("1.1.1.99999999999999999999",), ("100.64.3.7",)], "s string")
    n, bad = ip_octets_to_number("s")
    assert [tuple(r) for r in df.select(n, bad).collect()] == [
        (2071884482, False), (4294967295, False), (16843008, False), (None, True), (1681916679, False)]
