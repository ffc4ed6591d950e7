"""Personal data against plain regular expressions, masking, and discovery by context. All data is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from arrearscope.llm.private_data import KINDS, find_private_data, listed, mask_private_data, with_findings

SCHEMA = "doc_id long, text string, found string, key int"


def plain_spans(text: str) -> str:
    def number(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    }
    found = [(m.start(), KINDS.index(kind), kind, m.end()) for kind, (pattern, valid) in checks.items() for m in re.finditer(pattern, text) if valid(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_matches_plain_expressions_on_random_texts(spark):
    rng = random.Random(12)
    parts = ["a", "é", "😀", "@", "@b.co", ".", "..", "-", " ", "  ", "+", "+1 (555) 010", "4111 1111", "1111-1111", "5", "0", "255", "256", ".1", "10.0.0.1", "_", "%", "x@y.z", "\n", "12"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40))), "x", 1) for i in range(1500)]
    rows += [(2000, "4111111111111111 or 4111-1111 1111 1111, not 4111111111111112", None, None), (2001, "a" * 9_000 + "1" * 5_000 + ".1" * 3_000, None, None)]
    rows += [(2002, None, None, None), (2003, "", None, None), (None, "me@home.org", None, None), (2000, rows[1500][1], None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).drop("found", "key")
    base = F.filter("found", lambda span: span.kind != "id")
    got = sorted((str(r[0]), r[1]) for r in with_findings(docs).select("doc_id", listed(base)).collect())
    assert got == sorted((str(i), plain_spans(text or "")) for i, text, *_ in rows)


def test_masking_keeps_everything_else(spark):
    rows = [(1, "😀 write to me@home.org or +1 (555) 010-2345!", "x", 1), (2, "nothing here", "x", 2), (3, None, None, None), (3, None, None, None), (4, "10.0.0.1", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n int")
    masked = sorted(map(tuple, mask_private_data(docs).collect()))
    assert masked[:2] == [(1, "😀 write to <email> or <phone>!", "x", 1), (2, "nothing here", "x", 2)]
    assert [row[1] for row in masked[2:]] == [None, None, "<ip>"]


def test_trusted_contexts_reveal_unseen_identifiers(spark):
    known = [(i, f"the account of user{i}@mail.org was closed, ticket number 10020{i:02d}5 stays", None, None) for i in range(60)]
    unseen = (99, "the account of kx-7719-2203 was closed, order 5550001 left", None, None)
    found = find_private_data(spark.createDataFrame([*known, unseen], SCHEMA)).where("doc_id = 99").first()
    assert [unseen[1][span.start : span.end] for span in found.found] == ["kx-7719-2203"]


def test_trusted_contexts_reveal_all_ways_of_writing(spark):
    known = [(i, f"the account of user{i}@mail.org was closed", None, None) for i in range(90)]
    codes = ["4111 1111 1111 1112", "(555) 010-2345", "K-123", "12.345.6", "AB 12 34 56 C", "77"]
    unseen = [(100 + i, f"the account of {code} was closed in 2019, room 12", None, None) for i, code in enumerate(codes)]
    unseen.append((200, "from 10.0.0.1 the account of 10.0.0.2 5550001 was closed", None, None))
    found = {row.doc_id: row.found for row in find_private_data(spark.createDataFrame([*known, *unseen], SCHEMA)).where("doc_id >= 100").collect()}
    assert [[text[span.start : span.end] for span in found[i]] for i, text, *_ in unseen[:-1]] == [[code] for code in codes]
    assert [span.kind for span in found[200]] == ["ip", "ip"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA).select("doc_id", "text")
    assert with_findings(docs).collect() == [] and mask_private_data(docs).collect() == []


def test_digest_text(spark):
    row = with_findings(spark.createDataFrame([(1, "x@y.zz 10.0.0.1")], "doc_id long, text string")).select(listed(F.col("found")), F.sha2(listed(F.col("found")), 256)).first()
    assert row[0] == "email:0:6,ip:7:15" and row[1] == hashlib.sha256(row[0].encode()).hexdigest()
