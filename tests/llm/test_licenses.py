import textwrap
from importlib.resources import files

import pytest
from conftest import prose

from marquee.llm.licenses import NOTICES, WHOLE_TEXTS, WORDINGS, find_licenses, scan_licenses


def test_known_wordings_are_named():
    for license_id, wording in WORDINGS:
        text = f"{prose(1, 20)}\n{wording}\n{prose(2, 20)}"
        found = find_licenses(text)
        assert [(f["license"], f["missing_words"]) for f in found] == [(license_id, 0)], wording
        assert text[found[0]["start"] : found[0]["end"]] in wording


@pytest.mark.parametrize("sign", ["", " * ", "# ", "// "])
def test_notices_wrapped_over_lines_are_named(sign):
    for license_id, notice in NOTICES:
        lines = "\n".join(sign + line for line in textwrap.wrap(notice, 76))
        found = find_licenses(f"{prose(1, 200)}\n{lines}\n{prose(2, 200)}")
        assert [(f["license"], f["missing_words"]) for f in found] == [(license_id, 0)], notice


def test_whole_license_texts_are_one_notice():
    for name in WHOLE_TEXTS:
        text = files("marquee.llm").joinpath("license_texts", f"{name}.txt").read_text()
        found = find_licenses(f"{prose(1, 50)}\n\n{text}\n{prose(2, 50)}")
        assert (found[0]["license"], found[0]["missing_words"]) == (name, 0)
        assert len(found) == 1


def test_differences_and_innocent_lines():
    found = find_licenses("Released under the MIT Licence.")
    assert [(f["license"], f["differences"]) for f in found] == [("MIT", "-License +Licence")]
    assert find_licenses("He lost his driving license and a permission is a permission.") == []


def test_odd_and_empty_tables(spark, odd_rows):
    notice = spark.createDataFrame([(500, "Licensed under CC BY 4.0.")], "doc_id long, text string")
    assert [r.license for r in scan_licenses(odd_rows.select("doc_id", "text").union(notice)).collect()] == ["CC-BY-4.0"]
    assert scan_licenses(odd_rows.limit(0)).count() == 0


def test_very_many_license_lines():
    text = "Some code. See the license of part 7 for more.\n" * 20000
    assert find_licenses(text + "Licensed under the MIT License.\n")[-1]["license"] == "MIT"
