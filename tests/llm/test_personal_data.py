"""Personal data against a plain search, and the judge on forms it must tell apart.

All people, addresses and numbers here are made up for the test."""

import hashlib
import random
import re

import pytest

from rosterkit.llm.personal_data import FORMS, GENERATORS, find_personal_data, personal_data_report
from rosterkit.llm.secrets import redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    double = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in double) % 10 == 0


def _plainly(text: str) -> list[str]:
    """All usual forms of a text, one match after the other."""
    found = []
    for kind, (name, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if name == "ip" else True,
                "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[name]
            if valid:
                found.append((m.start(), kind, f"{name}:{m.start()}:{m.end()}"))
    return [line for *_, line in sorted(found)]


def _texts() -> list[str | None]:
    rng = random.Random(5)
    pieces = [
        "jo.doe@mail.example.com", "a@b.c_d@e.f", "x@y@z.org", "10.0.0.256", "1.2.3.4.5.6.7.8", "007.1.1.255", "4111 1111 1111 1111",
        "4111-1111-1111-1112", "+1 (202) 555-0114", "+49 30 1234", "12", "é", "call", "2024-05-17", "(202) 555-0114", "jo (at) mail.example (dot) com", ".", "@", "+", " ",
    ]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " ", " and "]) for _ in range(12)) for _ in range(300)]
    return [*texts, None, "", "9" * 300_000, "a" * 300_000 + "@", "+1" + " " * 300_000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash") for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "nobody@mail.example.com", "")], "doc_id long, text string, spans string")


def test_usual_forms_are_those_of_a_plain_search(documents):
    rows = personal_data_report(documents).collect()
    texts = _texts()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "nobody@mail.example.com" if row.doc_id is None else texts[row.doc_id] or ""
        expected = _plainly(text) if len(text) < 100_000 else []  # the long ones hold nothing, but a plain search takes hours
        usual = [s for s in row.spans.split(",") if s.split(":")[0] in PLAIN]
        assert usual == expected and row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(name) for s in expected) for name in PLAIN]


def test_unusual_forms_are_judged_by_format(spark):
    rng = random.Random(1)
    known = [f"call +1 ({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04} or write jo{i if i % 2 else chr(97 + i % 26)}@mail.example.com about it" for i in range(400)]
    other = [f"on {rng.randint(1990, 2030)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)} some {rng.randint(10**6, 10**9)} came" for i in range(400)]
    asked = ["please call (202) 555-0114 now", "write jo (at) mail.example (dot) com", "due 2024-05-17 for 12.500.000 people", "nothing"]
    table = spark.createDataFrame(list(enumerate([*asked, *known, *other])), "doc_id long, text string")
    found = find_personal_data(table)
    kept = {r.doc_id: r.text for r in redact(table, found, "[gone]").where("doc_id < 4 OR doc_id >= 404").collect()}
    assert [kept[i] for i in range(4)] == ["please call [gone] now", "write [gone]", asked[2], asked[3]]
    assert sum("[gone]" in kept[i] for i in range(404, 804)) == 0


def test_empty_table(documents):
    assert personal_data_report(documents.limit(0)).count() == 0
    assert len({form.name for form in [*FORMS, *GENERATORS]}) == 7
