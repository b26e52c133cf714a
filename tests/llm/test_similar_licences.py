"""Licences whose notices resemble a known one are not taken for it."""

import random

from faktura.llm import licences

SIMILAR = [
    "Licensed under the GNU Lesser General Public License, version 3.",
    "This work is licensed under the GNU Affero General Public License, version 3.",
    "This library is free software: you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public License as published by\n"
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "Licensed under the Apache License, Version 1.1.",
    "Licensed under the Eclipse Public License, version 2.0.",
    "Licensed under CC BY-NC-ND 4.0.",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "This project is licensed under the terms of the ISC license.",
]
KNOWN = {
    "Licensed under the GNU General Public License, version 2.": "GPL",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under the Mozilla Public License, version 2.0.": "MPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY",
    "This project is licensed under the terms of the MIT license.": "MIT",
}


def test_similar_licences_are_not_named(spark):
    rng = random.Random(1)
    ordinary = ["\n".join(" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(12)) for _ in range(3)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate([*SIMILAR, *KNOWN, *ordinary])), "doc_id long, text string")
    found = {r.doc_id: r.family for r in licences.licence_notices(docs, licences.fit(docs)).collect()}
    assert found == {len(SIMILAR) + i: family for i, family in enumerate(KNOWN.values())}


def test_every_document_shapes_the_classifier(spark):
    docs = spark.range(8_000).selectExpr("id as doc_id", "concat('She renewed her driving license in town ', id) as text")
    seen = licences.fit(docs).classifier.summary.predictions.where(f"label = {licences.OTHER}").count()
    assert seen == docs.where("pmod(xxhash64(doc_id), 2) = 0").count() + 1  # and the text without words
