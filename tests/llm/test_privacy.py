"""Personal data against Python's regular expressions, and revealing words on a small made-up corpus."""

import random
import re

from pyspark.sql import functions as F

from berthlake.llm.privacy import KINDS, cleaned, find_personal_data

from .conftest import ODD_TEXTS

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = [(EMAIL, lambda m: True), (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
              (CARD, lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))), (PHONE, lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (form, ok) in enumerate(checks) for m in form.finditer(text or "") if ok(m))


def test_forms_of_personal_data(spark):
    rng = random.Random(7)
    # Made-up addresses and numbers, whole, broken and run together.
    parts = ["a.b@c.de", "x@y", "@", "@a.b", "1.2.3.4", "300.1.1.1", "001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "79927398713", "+49 (30) 1234567", "+1", "123456789012345678901234", ".", "-", " ", "_", "é", "𝄞", "\n", "0" * 14, "+", "%", "1.2.3.4@host.com", "4111111111111111@host.com"]
    texts = [*ODD_TEXTS, "4" * 30000, "a" * 30000 + "@", "1 " * 9000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(500)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int").repartition(4)
    found = {r.doc_id: [tuple(s) for s in r.pii_spans if s.kind < 4] for r in find_personal_data(frame).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}


def test_revealing_words(spark):
    # A made-up corpus: "Quillfeather" stands only beside one address, "harbour" everywhere.
    rows = [(i, f"Write to Quillfeather at the harbour, q@example.org please {i}") for i in range(5)]
    rows += [(10 + i, "the harbour is open, write please") for i in range(20)]
    rows += [(40 + i, f"mossy lane, m@example.org {i}") for i in range(3)] + [(50, "a mossy stone"), (51, "lane"), (52, "lane"), (53, "lane"), (54, "lane")]
    frame = spark.createDataFrame(rows + [rows[0], (None, None)], "doc_id long, text string")
    found = find_personal_data(frame, keep=("doc_id", "text"))
    told = {(r.text[s.start:s.end], KINDS[s.kind]) for r in found.collect() for s in r.pii_spans if s.kind >= 4}
    assert told == {("Quillfeather", "remove"), ("to", "remove"), ("at", "remove"), ("mossy", "general")}
    text = {r.doc_id: r.clean for r in found.select("doc_id", cleaned(F.col("text"), F.col("pii_spans")).alias("clean")).collect()}
    assert text[1] == "Write    the harbour, [EMAIL] please 1" and text[None] is None
    assert text[41] == "[TERM] lane, [EMAIL] 1" and text[10] == rows[5][1]
    assert find_personal_data(frame.where("false")).count() == 0


def test_revealing_words_far_from_the_entity(spark):
    # A made-up corpus: "Quillfeather" shares its documents with one address, but stands far from it, and once without it.
    filler = "the harbour is open and the boats are in " * 5
    rows = [(i, f"Quillfeather {filler} q@example.org, 3Quillfeather") for i in range(5)] + [(9, "ask QUILLFEATHER, not xQuillfeather")]
    rows += [(10 + i, filler) for i in range(20)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), keep=("doc_id", "text")).collect()
    told = {r.doc_id: [r.text[s.start:s.end] for s in r.pii_spans if s.kind >= 4] for r in found}
    assert told == {i: ["Quillfeather"] * 2 if i < 5 else ["QUILLFEATHER"] if i == 9 else [] for i, _ in rows}


def test_words_that_reveal_what_rare_entities_share(spark):
    # Made-up addresses, each in one document only. "Acmeships" goes with one domain; the other domain is too common to be revealed.
    rows = [(i, f"the boats of Acmeships, u{i}@acme.example") for i in range(12)]
    rows += [(20 + i, f"the boats of {'seldom' if i < 3 else 'others'}, v{i}@post.example") for i in range(60)]
    rows += [(100 + i, "the boats of others") for i in range(60)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), keep=("text",)).collect()
    told = [(r.text[s.start:s.end], KINDS[s.kind]) for r in found for s in r.pii_spans if s.kind >= 4]
    assert told == [("Acmeships", "remove")] * 12
