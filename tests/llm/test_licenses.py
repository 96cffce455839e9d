import math
import random
import re
import textwrap
import time
from collections import Counter

import pytest

from featureworks.llm.license_templates import PROPRIETARY, TEMPLATES
from featureworks.llm.licenses import scan_licenses
from tests.frames import collect_by_key, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

# All files and notices in this module are synthetic test data.
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def make_files_df(files):
    return make_df(
        "doc_id bigint, path string, text string",
        [(n, *file) for n, file in enumerate(files)],
    )


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def cosine_similarities(passage: str, templates) -> list[tuple[str, float]]:
    def count_terms(text: str) -> Counter:
        words = tokenize(text)
        return Counter(
            words + [f"{first} {second}" for first, second in zip(words, words[1:])]
        )

    doc_freq = Counter(
        term for _, template_text in templates for term in count_terms(template_text)
    )

    def tfidf_vector(text: str) -> dict[str, float]:
        idf = {
            term: 1 + math.log((1 + len(templates)) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    query = tfidf_vector(passage)
    return [
        (name, sum(query.get(term, 0) * x for term, x in tfidf_vector(text).items()))
        for name, text in templates
    ]


def best_cosine_match(passage: str) -> tuple[str, float]:
    return max(cosine_similarities(passage, TEMPLATES), key=lambda score: score[1])


def reference_license_match(
    path: str, text: str, templates
) -> tuple[str, float] | None:
    """Return the best license match for a single-notice file by scoring every passage and sliding window."""
    parts = [*text.split("\n"), *text.split("\n\n"), *[text] * path.endswith("LICENSE")]
    passages = [
        *parts,
        *(sentence for part in parts for sentence in re.split(r"(?<=[.!?])\s+", part)),
    ]
    words = tokenize(text)
    lengths = [len(tokenize(template_text)) for _, template_text in templates]
    passage_scores = [
        score
        for passage in passages
        for score in cosine_similarities(passage, templates)
    ]
    window_scores = [
        cosine_similarities(" ".join(words[start : start + length]), templates)[index]
        for index, length in enumerate(lengths)
        for start in range(max(len(words) - length, 0) + 1)
    ]
    best_matches = [
        max(scores, key=lambda score: score[1])
        for scores in (passage_scores, window_scores)
    ]
    return next((match for match in best_matches if match[1] >= 0.7), None)


def test_random_directory_tree_matches_brute_force_reference():
    rng = random.Random(2)
    templates = [
        ("Harbour", "Use it as you see fit, and say who made it"),
        ("Closed", "Hands off"),
        ("Z", "zlib"),
    ]
    templates.append(
        (
            "Share",
            "Whoever improves this work must share the improvement with everybody",
        )
    )
    files = {}
    for index in range(150):
        notice = [
            word for word in rng.choice(templates)[1].split() if rng.random() < 0.75
        ] * (rng.random() < 0.6)
        prefix = random_text(rng, rng.choice([0, 2, 10, 252]))
        text = rng.choice([" ", ". ", "\n", "\n\n"]).join(
            [prefix, " ".join(notice), random_text(rng, rng.randrange(3))]
        )
        folder = "".join(rng.choices(["a/", "b/", "c/"], k=rng.randrange(4)))
        files[folder + rng.choice(["LICENSE", *[f"{index}.c"] * 7])] = text
    direct_matches = {
        path: reference_license_match(path, text, templates)
        for path, text in files.items()
    }
    actual = collect_by_key(
        scan_licenses(make_files_df(files.items()), templates),
        "path",
        "license",
        "similarity",
        "declared_in",
    )
    for path in files:
        ancestor_licenses = [
            f"{path[:end]}LICENSE"
            for end in range(len(path), -1, -1)
            if end == 0 or path[end - 1] == "/"
        ]
        source = (
            path
            if direct_matches[path]
            else next(filter(files.__contains__, ancestor_licenses), None)
        )
        name, similarity = direct_matches.get(source) or (None, None)
        assert actual[path] == (name, pytest.approx(similarity, abs=1e-6), source)


def test_lists_all_licenses_and_detects_spdx_tags_without_templates():
    cc_title = "Creative Commons Attribution-NonCommercial{} 4.0 International"
    texts = {
        "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) AND MIT": [
            "GPL-2.0",
            "MIT",
        ],
        "<!-- SPDX-License-Identifier: BSD-4-Clause -->": ["BSD-4-Clause"],
        "SPDX-License-Identifier: Harbour-1.0+": ["Harbour-1.0"],
        f"{APACHE} The icons: {MIT}": ["Apache-2.0", "MIT"],
        "License: GNU General Public License, version 3": ["GPL-3.0"],
        cc_title.format(""): ["CC-BY-NC-4.0"],
        f"This work is licensed under a {cc_title.format('-NoDerivatives')} License.": [
            "CC-BY-NC-ND-4.0"
        ],
        "Photos: CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Made available under the terms of the Eclipse Public License 2.0 only": [
            "EPL-2.0"
        ],
    }
    files = [
        *((f"{n}.txt", text) for n, text in enumerate(texts)),
        ("LICENSE", "ISC License"),
    ]
    actual = collect_by_key(
        scan_licenses(make_files_df(files)), "doc_id", "license", "licenses"
    )
    assert [actual[n] for n in range(len(texts))] == [
        (names[0], names) for names in texts.values()
    ]


def test_scans_long_keyword_heavy_text_to_the_end_within_time_limit():
    start_time = time.monotonic()
    text = f"{random_text(random.Random(3), 19)} license " * 12_000 + MIT
    assert collect_by_key(
        scan_licenses(make_files_df([("long.txt", text)])), "path", "license"
    ) == {"long.txt": "MIT"}
    assert len(text) > 1_900_000 and time.monotonic() - start_time < 60


def test_license_file_title_determines_version():
    titles = {
        "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007",
        "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991",
        "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999",
        "Apache-2.0": "Apache License\n   Version 2.0, January 2004\n   https://www.apache.org/licenses/",
    }
    files = [
        (f"{name}/COPYING", f"{title}\n\nThe terms of this License follow.")
        for name, title in titles.items()
    ]
    files += [(f"{name}/src/main.c", "int main;") for name in titles]
    actual = collect_by_key(scan_licenses(make_files_df(files)), "path", "license")
    assert actual == {path: path.split("/")[0] for path, _ in files}


def test_detected_license_and_cosine_similarity_match_reference():
    notices = {
        MIT: "MIT",
        "// licenced under the apache licence version 2.0": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Distributed under the GNU General Public License version 2": "GPL-2.0",
        "Under the GNU Lesser General Public License, version 3, version 3 only": "LGPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "All rights reserved.": PROPRIETARY,
    }
    filler = random_text(random.Random(0), 20_000)
    files = [
        (f"{n}.txt", f"{filler}\n{notice}\nThe end.")
        for n, notice in enumerate(notices)
    ]
    actual = collect_by_key(
        scan_licenses(make_files_df(files)), "doc_id", "license", "similarity"
    )
    for n, (notice, name) in enumerate(notices.items()):
        assert (
            actual[n] == (name, pytest.approx(best_cosine_match(notice)[1], abs=1e-6))
            and best_cosine_match(notice)[0] == name
        )


def test_detects_wrapped_headers_and_ignores_unrelated_license_mentions():
    headers = [
        (name, template_text)
        for name, template_text in TEMPLATES
        if len(template_text) > 130
    ]
    commented = [
        textwrap.indent(textwrap.fill(" ".join(text.split()), 60), " * ")
        for _, text in headers
    ]
    texts = [
        f"/*\n * All rights reserved.\n *\n{header}\n */\nint main() {{}}"
        for header in commented
    ]
    texts += [
        "She lost her driving license under the bridge, version 2 of the story goes.",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_key(
        scan_licenses(make_files_df((None, text) for text in texts)),
        "doc_id",
        "license",
    )
    assert [actual[n] for n in range(len(texts))] == [name for name, _ in headers] + [
        None
    ] * (1 + len(EDGE_CASE_TEXTS))


def test_detects_notices_in_copyright_lines_and_prose():
    lines = {
        "Copyright (c) 2020 Acme Inc. All rights reserved.": PROPRIETARY,
        "Copyright 2020 Jane Doe. Released under the MIT License.": "MIT",
        "Licensed under the MIT License. See LICENSE in the project root for license information.": "MIT",
        "All rights reserved.\nAcme has since had it released under the MIT License for anyone to use": "MIT",
        "Photos by Jane Doe (CC-BY-NC 4.0) taken at the harbour": "CC-BY-NC-4.0",
        "This work is licensed under the\nApache License, Version 2.0 as agreed with Acme last spring": "Apache-2.0",
        "We reserved a table, and all rights of way were licensed under the old bridge act": None,
        "Acme says this work is licensed under the Harbour License and nothing else": None,
    }
    reworded = "Licensed under the Apache License."
    files = [
        (None, line)
        for line in [
            *lines,
            f"Copyright 2020 Jane Doe. {reworded} Ask Acme for details.",
        ]
    ]
    actual = collect_by_key(
        scan_licenses(make_files_df(files)), "doc_id", "license", "similarity"
    )
    assert [actual[n] for n in range(len(lines))] == [
        (name, name and 1.0) for name in lines.values()
    ]
    assert actual[len(lines)] == (
        "Apache-2.0",
        pytest.approx(best_cosine_match(reworded)[1], abs=1e-6),
    )


def test_detects_every_template_embedded_in_long_line(no_broadcasts):
    filler = " ".join(re.findall(r"\w+", random_text(random.Random(1), 150)))
    files = [
        (None, " ".join([filler, *re.findall(r"\w+", template_text), filler]))
        for _, template_text in TEMPLATES
    ]
    actual = collect_by_key(
        scan_licenses(make_files_df(files)), "doc_id", "license", "similarity"
    )
    assert [actual[n] for n in range(len(files))] == [
        (name, 1.0) for name, _ in TEMPLATES
    ]


def test_full_header_takes_precedence_over_partial_match_and_brief_mention():
    bsd2, bsd3 = (
        " ".join(text.split())
        for name, text in TEMPLATES
        if text.startswith("Redistribution")
    )
    bsd3 = bsd3.replace("the copyright holder", "Acme")
    disclaimer = (
        'This software is provided by the copyright holders and contributors "as is", without warranty. '
        * 3
    )
    texts = {
        bsd3: "BSD-3-Clause",
        bsd3.replace(". ", ".\n\n") + f"\n\n{disclaimer}": "BSD-3-Clause",
        f"{bsd2} {disclaimer}": "BSD-2-Clause",
        f"{bsd3}\n\nThe icons that Jane Doe drew come with the MIT License instead.": "BSD-3-Clause",
    }
    actual = collect_by_key(
        scan_licenses(make_files_df((None, text) for text in texts)),
        "doc_id",
        "license",
    )
    assert [actual[n] for n in range(len(texts))] == list(texts.values())


def test_inherits_from_nearest_license_file(no_broadcasts):
    expected = {
        ("a/LICENSE", MIT): ("MIT", "a/LICENSE"),
        ("a/x/y/deep.c", None): ("MIT", "a/LICENSE"),
        ("a/x/own.c", APACHE): ("Apache-2.0", "a/x/own.c"),
        ("a/x/license.py", APACHE): ("Apache-2.0", "a/x/license.py"),
        ("a/x/license_utils.py", "code"): ("MIT", "a/LICENSE"),
        ("a/v/LICENSE-APACHE-2.0.txt", APACHE): (
            "Apache-2.0",
            "a/v/LICENSE-APACHE-2.0.txt",
        ),
        ("a/v/z.c", "code"): ("Apache-2.0", "a/v/LICENSE-APACHE-2.0.txt"),
        ("a/vendor/Copying.txt", APACHE): ("Apache-2.0", "a/vendor/Copying.txt"),
        ("a/vendor/LICENSE-MIT", MIT): ("MIT", "a/vendor/LICENSE-MIT"),
        ("a/vendor/lib/z.c", ""): ("Apache-2.0", "a/vendor/Copying.txt"),
        ("a/odd/LICENCE.md", "Ask us first."): (None, "a/odd/LICENCE.md"),
        ("a/odd/z.c", "code"): (None, "a/odd/LICENCE.md"),
        ("ab/z.c", "code"): (PROPRIETARY, "COPYING"),
        ("COPYING", "All rights reserved"): (PROPRIETARY, "COPYING"),
        ("", "code"): (PROPRIETARY, "COPYING"),
        (None, "code"): (None, None),
    }
    expected |= {(f"a/hot/{n}.c", "code"): ("MIT", "a/LICENSE") for n in range(200)}
    files_df = with_conflicting_columns(make_files_df(expected))
    actual = Counter(
        (row.path, row.license, row.declared_in)
        for row in scan_licenses(files_df.union(files_df)).collect()
    )
    assert actual == {
        (path, *license_info): 2 for (path, _), license_info in expected.items()
    }


def test_empty_input_returns_no_rows():
    assert scan_licenses(make_files_df([])).collect() == []
