"""Stored JSON resources: stop lists, topic trees and answers, including damaged files."""

from __future__ import annotations

from topicframe.operators.related import stored_response

TREE = '{"name": "flash", "children": [{"name": "a", "children": [{"name": "a", "size": 0.5}, {"name": "b", "size": null}]}]}'


def _resources(spark):
    # Made-up resource files: good and damaged stop lists, trees and answers.
    return spark.createDataFrame(
        [
            ("stopwords/good.json", '{"stopwords": ["the", "The", " about", ""]}'),
            ("stopwords/cut.json", '{"stopwords": ["the", "a'),
            ("stopwords/string.json", '{"stopwords": "the"}'),
            ("stopwords/empty.json", ""),
            ("stopwords/bom.json", '\ufeff{"stopwords": ["x"], "note": "extra key"}'),
            ("stopwords/extra.json", '{"stopwords": ["x"], "note": "extra key"}'),
            ("topics/current.json", TREE),
            ("topics/broken.json", '{"name": "x", "children": [{"name"'),
            ("answers/gadget.json", '{"slug": "gadget", "datum": ["time"]}'),
        ],
        "path string, body string",
    )


def test_stored_answers_must_be_whole_and_well_typed(spark):
    bodies = {  # made-up answers
        "good": '{"slug": "Good", "datum": ["x"], "note": 1}\n', "none": '{"slug": "none", "datum": []}', "junk": '{"slug": "junk", "datum": ["x"]} junk',
        "number": '{"slug": 5, "datum": ["x"]}', "mixed": '{"slug": "mixed", "datum": ["x", 1]}', "lacks": '{"slug": "lacks"}',
    }
    answers = spark.createDataFrame(list(bodies.items()), "word string, body string")
    slugs = spark.createDataFrame([(w,) for w in [*bodies, "other"]], "slug string")
    found = {r.slug: (r.response_slug, r.datum) for r in stored_response(slugs, answers).collect()}
    assert found.pop("other") == ("other", ["'other' is not present in the text corpus"])
    assert found == {w: (None, None) for w in bodies} | {"good": ("Good", ["x"]), "none": ("none", [])}
