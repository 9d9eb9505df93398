"""Fixed patterns for personal data against their plain statements, on made-up texts."""

import random
import re

from thermocast.llm.personal_data import fixed_spans, luhn

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
            if good:
                found.append((kind, *m.span()))
    return found


def test_random_texts_match_the_plain_patterns():
    draw = random.Random(3)
    parts = ["a@b.c", "x.y@", "@", ".", "..", "1.2.3.4", "255", "256.", "0", "00", "4000123412341234", "4539578763621486", " ", "-", "+", "+4", "(", ")",
             "12", "7", "a", "é", "_%", "\n", "+1 (212) 555-0142", "a.b@c-d.e.f"]
    count = 0
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        want = plain_spans(text)
        assert fixed_spans(text) == want, text
        count += len(want)
    assert count > 10_000


def test_long_runs_of_zeros_are_one_number():
    zeros = "0" * 5000
    assert fixed_spans(f"{zeros}1.2.3.4 {zeros}.0.0.0 {zeros}256.1.1.1") == [("ip", 0, 5007), ("ip", 5008, 10014)]
