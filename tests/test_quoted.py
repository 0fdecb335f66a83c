"""The quote-aware split against a character-by-character parser."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from policylens.functions.quoted import first_difference, padded, quoted_fields


def parse_by_hand(line: str) -> list[str]:
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed, j = True, j + 1
                    break
                buf.append(line[j])
                j += 1
            if not closed:
                fields.append("".join(buf))
                return fields
            k = line.find(",", j)
            k = n if k < 0 else k
            buf.append(line[j:k])
            fields.append("".join(buf))
            if k == n:
                return fields
            i = k + 1
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


def pad(fields, n=26):
    return (fields + [""] * n)[:n]


EXAMPLES = [
    'a,"b,c",d',
    'a,"x""y"z,w',
    'a,"unterminated,q,r',
    'a, "sp",q',
    '"",,',
    'a,b"c,d',
    ",a",
    "a,,b",
    "",
    '"ab""',
    '"ab"""c,',
    '"United States",USA,Utah',
    "ünï,\"cjk 通知, 第545号\",x",
]


def _spark_fields(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id int, line string")
    got = df.select("id", padded(quoted_fields("line")).alias("f")).collect()
    return {r.id: list(r.f) for r in got}


def test_examples(spark):
    got = _spark_fields(spark, EXAMPLES)
    for i, line in enumerate(EXAMPLES):
        assert got[i] == pad(parse_by_hand(line)), line


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet='ab,"  ', max_size=30), min_size=1, max_size=20))
def test_random_lines(spark, lines):
    got = _spark_fields(spark, lines)
    for i, line in enumerate(lines):
        assert got[i] == pad(parse_by_hand(line)), line


def test_long_note_does_not_overflow(spark):
    line = 'a,"' + ("x, y"" " * 6000) + '",b'
    got = _spark_fields(spark, [line])[0]
    assert got == pad(parse_by_hand(line))


def test_first_difference(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ("a,b,c",)], "line string").select(
        F.split(F.col("line"), ",", -1).alias("plain"), quoted_fields("line").alias("quoted")
    )
    got = [r.d for r in df.select(first_difference(F.col("plain"), F.col("quoted")).alias("d")).collect()]
    assert got == [1, None]
