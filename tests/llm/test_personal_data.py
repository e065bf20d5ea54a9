import hashlib
import random
import re

from marquee.llm.personal_data import KINDS, find_personal_data, personal_data_report, redact_documents, redacted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def valid(kind, text):
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    return {k: [m.span() for m in re.finditer(p, text) if valid(k, m[0])] for k, p in PATTERNS.items()}


def test_anchors_find_what_the_patterns_find():
    # made-up fragments, joined at random so that candidates touch and overlap
    parts = ["a@b.co", "@", ".", "x.y@", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (202) 555-0143", "+", " ", "-", "7", "é", "b@c@d.e", "00.01", "\n", "(", "12345678", "token"]
    rng = random.Random(5)
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        found = find_personal_data(text)
        assert {k: found[k] for k in PATTERNS} == expected(text), text


def test_addresses_and_accounts():
    text = 'See https://ann:pw1@host.example/x or mailto:ann@host.example; token = "24be64439e" and account of 2020'  # made up
    found = find_personal_data(text)
    assert [text[a:b] for a, b in found["address"]] == ["https://ann:pw1@host.example/x", "mailto:ann@host.example;"]
    assert [text[a:b] for a, b in found["account"]] == ["24be64439e"]
    assert redacted(text) == 'See [ADDRESS] or [ADDRESS] token = "[ACCOUNT]" and account of 2020'


def test_report_and_odd_tables(documents, odd_rows, texts):
    for row in personal_data_report(documents).collect():
        want = expected(texts[row.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k in PATTERNS for a, b in want[k])
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(want[k]) for k in PATTERNS]
    assert personal_data_report(odd_rows).count() == odd_rows.count()
    clean = redact_documents(odd_rows)
    assert clean.columns == odd_rows.columns and clean.where("text is null").count() == odd_rows.where("text is null").count()
    assert len(KINDS) == 6


def test_long_runs_of_spaces_take_no_time():
    assert find_personal_data("token" + " " * 100000 + "!" + " token" + " \t" * 50000 + ": abc12345")["account"]
