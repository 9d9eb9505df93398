"""Language detection on made-up texts of three made-up languages."""

import random

import numpy as np
import pytest

from thermocast.llm.languages import detect_languages, fit_languages, subwords

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "ein", "ver", "ö"], "cc": ["ción", "que", "lo", "os", "mi"]}
TEXTS = "doc_id long, text string, lang string"


def text(draw, language, words):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(4)
    rows = [(k, text(draw, lang, draw.randint(1, 60)), lang) for k in range(150) for lang in SYLLABLES]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "12 34", "cc"), (903, text(draw, "aa", 9), None)]
    return fit_languages(spark.createDataFrame(rows, TEXTS))


def test_unseen_texts_get_their_language(spark, model):
    draw = random.Random(9)
    rows = [(k, text(draw, lang, draw.choice([3, 10, 3000])), lang) for k in range(60) for lang in SYLLABLES]
    found = detect_languages(spark.createDataFrame(rows, TEXTS), model).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert sum(r.language == r.lang for r in found) >= 0.97 * len(found)
    assert all(0 <= r.language_score <= 1 for r in found)
    reliable = [r.language == r.lang for r in found if r.language_reliable]
    assert len(reliable) > len(found) / 2 and np.mean(reliable) >= 0.97


def test_texts_without_letters_have_no_language(spark, model):
    rows = [(1, None, None), (2, "", None), (3, "12, 3!", None), (4, "😀", None), (5, "É", None), (6, "kalo", "x"), (6, "kalo", "x")]
    found = {r.doc_id: (r.language, r.language_score > 0) for r in detect_languages(spark.createDataFrame(rows, TEXTS), model).collect()}
    assert all(found[k] == ("und", False) for k in (1, 2, 3, 4)) and found[5][1] and found[6] == ("aa", True)


def test_clashing_columns_and_empty_tables(spark, model):
    rows = spark.createDataFrame([("kalo mitu", 1, "a", 2)], "text string, language int, row string, found int")
    only, = detect_languages(rows, model).collect()
    assert (only.text, only.row, only.found, only.language) == ("kalo mitu", "a", 2, "aa")
    none = spark.createDataFrame([], TEXTS)
    assert detect_languages(none, model).count() == 0
    untaught, = detect_languages(rows, fit_languages(none)).collect()
    assert (untaught.language, untaught.language_score, untaught.language_reliable) == ("und", 0.0, False)


def test_subwords_stay_within_words():
    texts = ["Ab c", "", "d2é", "xyz"]
    found, first = subwords([t.encode() for t in texts])
    ends = [*first[1:], len(found)]
    for low, high, plain in zip(first, ends, [" ab c ", "  ", " d é ", " xyz "]):
        plain = plain.encode()
        for column, length in enumerate((2, 3, 4)):
            runs = [plain[k:k + length] for k in range(len(plain) - length + 1)]
            want = [r for r in runs if b" " not in r[1:-1] and r.strip()]
            got = found[low:high, column]
            assert np.count_nonzero(got) == len(want) and len(set(got[got > 0])) == len(set(want))
