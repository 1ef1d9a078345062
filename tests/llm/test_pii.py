"""All personal data here is made up for the tests; the card numbers are public test numbers."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from daybook.llm.pii import BASE_KINDS, find_spans, luhn, mod97, personal_data, personal_data_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    return kind == "email" or (13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)


def plain(text):
    return [(k, m.start(), m.end()) for k in BASE_KINDS for m in re.finditer(PATTERNS[k], text) if right(k, m[0])]


def base(text):
    return [(s.kind, s.start, s.end) for s in find_spans(text) if s.kind in BASE_KINDS]


@given(st.lists(st.sampled_from(["a", "@", ".", "_b", "1", "0", "255", "+", " ", "-", "(", ")", "é", "@c.de", "4111111111111111", "+49 30 12345678"]), max_size=30))
def test_base_spans_equal_the_patterns(parts):
    text = "".join(parts)
    assert base(text) == plain(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 500_000, "+1" + "(" * 1_000_000, "a@" * 500_000, "A" * 1_000_000):
        find_spans(text)


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("DE89370400440532013000") and not mod97("DE88370400440532013000")


def test_context_decides_where_no_checksum_can():
    assert [s.kind for s in find_spans("call 555-1234")] == ["local_phone"]
    assert find_spans("room 555-1234") == []
    assert [s.kind for s in find_spans("SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00.")] == ["iban", "id_number"]
    plain_card, named = find_spans("4111111111111111")[0], find_spans("visa card 4111111111111111")[0]
    assert named.score > plain_card.score


def test_report(spark, documents, tables_of):
    texts = [None, "", "write to é a.b@c.de, host 10.0.0.1 or 10.0.0.256", "x" * 200_000 + " +49 30 12345678"]
    rows = {r.doc_id: r for r in personal_data_report(spark, tables_of(documents=documents(texts))).collect()}
    for i, text in enumerate(texts):
        named = ",".join(f"{k}:{a}:{b}" for k, a, b in plain(text or ""))
        assert rows[i].base_sha256 == hashlib.sha256(named.encode()).hexdigest()
        assert rows[i].spans == named
    assert (rows[2].n_email, rows[2].n_ip, rows[3].n_phone) == (1, 1, 1)


def test_empty_table(documents):
    assert personal_data(documents([])).count() == 0
