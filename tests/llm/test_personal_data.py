"""Personal data against the plain expressions it stands for; all names, numbers and tokens are made up."""

import hashlib
import random
import re
import time

from callscope.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = ["a", "@", ".", "-", "b", "1", "2", "+", " ", "(", ")", "é", "1.2.3.4", "0", "4111111111111111", "@a.b", "25", "_",
         "\n", "😀", "+1 (555) 010-9999"]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def spans_by_hand(text):
    out = []
    for order, (kind, expression) in enumerate(PLAIN.items()):
        for m in re.finditer(expression, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [span for _, _, span in sorted(out)]


def test_plain_spans_equal_their_expressions(spark):
    rng = random.Random(3)
    texts = [None, "", " "] + ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(3_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for row in personal_data.span_digests(personal_data.find_personal_data(docs)).collect():
        want = spans_by_hand(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k + ":") for s in want) for k in PLAIN]
        assert set(want) <= set(row.spans.split(","))


def found(text):
    return [(personal_data.KINDS[s.kind], text[s.start:s.end]) for s in personal_data.find_spans(text)]


def test_checks_and_nearby_words_decide_weaker_spans():
    assert found("IBAN DE89 3704 0044 0532 0130 00 BIC X") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert found("IBAN DE88 3704 0044 0532 0130 00 BIC X") == []
    assert found("call 030 1234567 today") == [("phone", "030 1234567")]
    assert found("part 030 1234567 fits") == []
    assert found("token = '9b0b3c6a43eb78aa99cb'") == [("secret", "9b0b3c6a43eb78aa99cb")]
    assert found("commit 9b0b3c6a43eb78aa99cb") == []
    assert found("1111111111111111 4111111111111111") == [("card", "4111111111111111")]


def test_long_texts_take_linear_time():
    start = time.monotonic()
    for part in ["a", "1", "1.", "+1 ", "a@", "@a", "1 ", "A1", "_", "DE89 ", "+", "0-"]:
        personal_data.find_spans(part * (400_000 // len(part)))
    assert time.monotonic() - start < 60


def test_masking_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "Mail ann@example.com or 10.0.0.1!"), (2, None), (3, "none")], "doc_id long, text string")
    masked = personal_data.mask_personal_data(personal_data.find_personal_data(docs))
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "Mail [email] or [ip]!", 2: None, 3: "none"}
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []
