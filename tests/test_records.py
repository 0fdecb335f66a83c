"""CSV records from export lines against a character-by-character reader."""

from __future__ import annotations

from collections import Counter

import numpy as np

from policylens.operators.records import policy_records
from policylens.plans import records


def read_records(text: str) -> list[list[str]]:
    i, n, out = 0, len(text), []
    while i < n:
        fields = []
        while True:
            if i < n and text[i] == '"':
                j, buf, closed = i + 1, [], False
                while j < n:
                    if text[j] == '"':
                        if j + 1 < n and text[j + 1] == '"':
                            buf.append('"')
                            j += 2
                            continue
                        closed, j = True, j + 1
                        break
                    buf.append(text[j])
                    j += 1
                if closed:
                    k = j
                    while k < n and text[k] not in ",\n":
                        k += 1
                    buf.append(text[j:k])
                    i = k
                else:
                    i = n
                fields.append("".join(buf))
            else:
                k = i
                while k < n and text[k] not in ",\n":
                    k += 1
                fields.append(text[i:k])
                i = k
            if i < n and text[i] == ",":
                i += 1
                continue
            if i < n and text[i] == "\n":
                i += 1
            break
        out.append(fields)
    return out


# Made-up export files: a note spanning lines, doubled quotes, a quote left open.
FILES = {
    "exports/a/responses.csv": [
        "﻿country,code,state,code,date,s,f,n,w",
        'United States,USA,Ohio,US_OH,20200101,0.00,1,"closed, then',
        'reopened ""partly""",0.00,1,"x"',
        "",
        "   ",
        ",,,,",
        'United States,USA,Iowa,US_IA,20200102,0.00,,"a ""q"" b"tail,0.00',
        'Canada,CAN,,,20200103,1.00,,"never closed',
        "United States,USA,Utah,US_UT,20200104,0.00,,,0.00",
    ],
    "exports/b/responses.csv": [
        "country,code",
        '"United States",USA,Maine,US_ME,20200105,0.00,,"',
        '"",0.00',
        "United States,USA,Maine,US_ME,20200106,0.00,,x\"y,0.00",
    ],
}


def expected_rows():
    rows = []
    for name, lines in FILES.items():
        text = "\n".join(lines)
        if text.startswith("﻿"):
            text = text[1:]
        for rec in read_records(text)[1:]:
            if rec == [""]:
                continue
            values = [(rec[i] if i < len(rec) else "") for i in range(26)]
            rows.append(tuple([name] + [v if v != "" else None for v in values]))
    return Counter(rows)


def _lines(spark):
    data = []
    for name, lines in FILES.items():
        offset = 0
        for line in lines:
            data.append((name, offset, line))
            offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(data, "source_file string, byte_offset long, line string")


def test_records_match_reader(spark):
    got = Counter(tuple(r) for r in policy_records(_lines(spark)).collect())
    assert got == expected_rows()


def test_records_across_tiny_chunks(spark):
    got = Counter(tuple(r) for r in policy_records(_lines(spark), chunk_bytes=20).collect())
    assert got == expected_rows()


def test_note_with_newline_is_one_field(spark):
    rows = {r.state: r for r in policy_records(_lines(spark)).collect()}
    assert rows["Ohio"].school_closing_notes == 'closed, then\nreopened "partly"'
    assert rows["Iowa"].school_closing_notes == 'a "q" btail'


def test_csv_reader_agrees_on_well_formed_csv(spark):
    import os
    import re
    import tempfile

    from policylens.sources.csv import read_policy_csv

    root = tempfile.mkdtemp(prefix="csv-")
    closed = {
        "exports/a/r.csv": FILES["exports/a/responses.csv"][:6],
        "exports/b/r.csv": ["country,code", 'United States,USA,Maine,US_ME,20200106,0.00,,"x, ""y""",0.00'],
    }
    for name, lines in closed.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write("".join(x + "\n" for x in lines))
    got = Counter(
        tuple([re.sub(r"^.*/exports/", "exports/", r[0])] + list(r[1:])) for r in read_policy_csv(spark, root).collect()
    )
    data = []
    for name, lines in closed.items():
        offset = 0
        for line in lines:
            data.append((name, offset, line))
            offset += len(line.encode("utf-8")) + 1
    lines_df = spark.createDataFrame(data, "source_file string, byte_offset long, line string")
    expected = Counter(tuple(r) for r in policy_records(lines_df).collect())
    assert got == expected


def test_records_of_real_exports_match_reader(spark, tables_dir):
    import pandas as pd

    from policylens.sources.tables import export_lines

    pdf = pd.read_parquet(f"{tables_dir}/response_lines.parquet")
    names = pdf["source_file"].str.split("/").str[-1]
    pdf = pdf[~names.str.match(r"^[_.]")].sort_values(["source_file", "byte_offset"])
    expected = Counter()
    for name, group in pdf.groupby("source_file"):
        text = "\n".join(group["line"])
        if text.startswith("﻿"):
            text = text[1:]
        for rec in read_records(text)[1:]:
            if rec == [""]:
                continue
            values = [(rec[i] if i < len(rec) else "") for i in range(26)]
            expected[tuple([name] + [v if v != "" else None for v in values])] += 1
    got = Counter(tuple(r) for r in policy_records(export_lines(spark, tables_dir)).collect())
    assert got == expected


def test_long_run_shares_of_random_chains():
    rng = np.random.default_rng(6)
    for trial in range(1000):
        chain = rng.random((5, 5)) * (rng.random((5, 5)) < 0.5) + np.eye(5)[rng.permutation(5)] * 0.1
        if trial % 10 == 0:
            chain = np.eye(5)[rng.permutation(5)]  # periodic
        if trial % 10 == 1:
            chain[2] = np.eye(5)[2]  # absorbing
        chain /= chain.sum(axis=1, keepdims=True)
        # The running average is the resolvent's limit as the discount goes to 1.
        discount = 1 - 1e-9
        expected = np.full(5, 0.2) @ np.linalg.inv(np.eye(5) - discount * chain) * (1 - discount)
        assert np.allclose(records.cesaro_limit_shares(list("abcde"), chain), expected, atol=1e-5)
