import re

from eventlake.llm.license_scan import scan_licenses
from eventlake.llm.license_texts import TEMPLATES
from tests.llm.rows import documents


def test_notices_and_changed_notices_are_found(spark):
    changed = TEMPLATES["mit"].replace("hereby ", "").replace("free of charge", "free of any charge")
    texts = [f"Été. {text} And more." for text in TEMPLATES.values()]
    texts += [changed, None, "", "all rights", "no notice here at all", "ALL RIGHTS\nRESERVED " * 3]
    found = {}
    for r in scan_licenses(documents(spark, texts)).collect():
        found.setdefault(r.doc_id, []).append(r)
    for i, (name, text) in enumerate(TEMPLATES.items()):
        own = [r for r in found[i] if r.license == name]
        assert len(own) == 1 and own[0].coverage == 1
        assert texts[i][own[0].start : own[0].end].strip('.") ') == text.strip('.") ')
    count = len(TEMPLATES)
    assert [r.license for r in found[count]] == ["mit"] and 0.9 < found[count][0].coverage < 1
    assert not any(i in found for i in range(count + 1, count + 5))
    assert len(found[count + 5]) == 3


def test_only_the_best_of_overlapping_notices_is_reported(spark):
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published "
        "by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    kinds = [("General Public", "2"), ("General Public", "3"), ("Lesser General Public", "2.1"), ("Affero General Public", "3")]
    texts = [*(gnu.format(*kind) for kind in kinds), "Licensed under CC BY-SA 3.0.", "Released under the ISC License."]
    found = sorted((r.doc_id, r.license) for r in scan_licenses(documents(spark, texts)).collect())
    assert found == list(enumerate(["gpl-2.0", "gpl-3.0", "lgpl-2.1", "agpl-3.0", "cc-by-sa-3.0", "isc-notice"]))


def test_short_notices_with_any_word_changed_are_found(spark):
    texts, names = ["Released under MIT License"], ["mit-notice"]
    for name in ("mit-notice", "apache-2.0-notice", "cc-by-4.0", "cc-by-sa-4.0", "cc-by-nc-4.0"):
        words = re.findall(r"\w+", TEMPLATES[name])
        for at in range(len(words)):
            texts.append(" ".join([*words[:at], "other", *words[at + 1 :]]))
            names.append(name)
    templates = {name: TEMPLATES[name] for name in names}
    for name in templates:
        own = [i for i, wanted in enumerate(names) if wanted == name]
        found = scan_licenses(documents(spark, [texts[i] for i in own]), {name: templates[name]}).collect()
        assert sorted(r.doc_id for r in found) == list(range(len(own)))


def test_empty_table(spark):
    assert scan_licenses(documents(spark, ["a"]).limit(0)).count() == 0
