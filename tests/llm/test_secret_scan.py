"""All keys, passwords and hosts in this module are fake test data."""

import random
import re
from collections import Counter
from hashlib import sha256

from colophon.llm import plans
from colophon.llm.secret_scan import RULES, STRONG_KINDS, Role, find_secrets
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "Made0Up1For2The3Test4xYzQwRtKpLmNbVcJhGf"
FILLER = "plain words " * 30


def reference_strong_findings(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )
    findings = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def reference_all_findings(
    text: str | None, max_distance: int = 200
) -> list[tuple[str, int, int, bool]]:
    """Compute the expected findings by checking every pair of candidate matches for a link."""
    text, candidates = text or "", []
    for rule in RULES:
        matches = re.finditer(rule.pattern, text, re.ASCII)
        spans = [
            match.span(match.re.groups)
            for match in matches
            if rule.accepts(match[match.re.groups])
        ]
        non_overlapping = [
            span
            for span in spans
            if all(span[1] <= start or end <= span[0] for start, end, _ in candidates)
        ]
        candidates += [
            (*span, rule) for span in (spans if rule.strong else non_overlapping)
        ]
    section_breaks = [
        match.start() for match in re.finditer(r"\n[ \t\r]*(?:\n|\[[\w .-]+\])", text)
    ]

    def are_linked(left: tuple, right: tuple) -> bool:
        end = min(left[1], right[1])
        start = max(left[0], right[0])
        is_near = 0 <= start - end <= max_distance and not any(
            end <= offset <= start for offset in section_breaks
        )
        return is_near and (left[2].role == Role.SECRET) != (
            right[2].role == Role.SECRET
        )

    annotated = [
        (*candidate, any(are_linked(candidate, other) for other in candidates))
        for candidate in sorted(candidates, key=lambda candidate: candidate[0])
    ]
    return [
        (rule.kind, start, end, linked)
        for start, end, rule, linked in annotated
        if rule.strong or linked
    ]


def test_linked_findings_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        FAKE_ACCESS_KEY_ID,
        FAKE_SECRET_KEY,
        "user=ann",
        "pwd=tiny1",
        "host: db.invalid",
        "sql://ann:t!ny@db.invalid",
    ]
    fragments += [
        "token=madeup123",
        "é😀",
        "plain words " * 2,
        "\n",
        "\n\n",
        "\n[two]",
    ] * 2
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(1_500)
    ]
    result_rows = find_secrets(
        make_documents_df(spark, rows), max_distance=30
    ).collect()
    assert all(
        row.secrets == reference_all_findings(row.text, 30) for row in result_rows
    )
    assert sum(finding.linked for row in result_rows for finding in row.secrets) > 1_000


def test_weak_matches_are_reported_only_near_a_complementary_match(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        "user=ann host=db.invalid": [],
        "pwd=tiny1": [],
        f"😀 {FAKE_ACCESS_KEY_ID} and {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID, True),
            ("random", FAKE_SECRET_KEY, True),
        ],
        f"{FAKE_ACCESS_KEY_ID} {FILLER} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID, False)
        ],
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID, False)
        ],
        "[one]\nuser = ann\n[two]\npwd = tiny1": [],
        "DB_USER=ann\nDB_PWD=tiny1": [
            ("account", "ann", True),
            ("password", "tiny1", True),
        ],
        "sql://ann:t!ny@db.invalid:5432/x": [
            ("account", "ann", True),
            ("password", "t!ny", True),
            ("endpoint", "db.invalid:5432", True),
        ],
        "host: db.invalid token: 'madeup123'": [
            ("endpoint", "db.invalid", True),
            ("assign", "madeup123", True),
        ],
    }
    for row in find_secrets(
        make_documents_df(spark, list(enumerate(cases)), partitions=1)
    ).collect():
        assert [
            (kind, row.text[start:end], linked)
            for kind, start, end, linked in row.secrets
        ] == cases[row.text]


def test_strong_findings_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "apiKEY",
        "paſſword",
        "toKen",
        "secret",
        "=",
        ":",
        " ",
        "'",
        "é😀",
        "\n",
        "AKIA",
        "AB12" * 3,
    ]
    fragments += ["deadbeef" * 2, "x", "user=ann "]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(100, 1_100)
    ]
    rows += [
        (20, "é" * 2_000_000 + f" {FAKE_ACCESS_KEY_ID}"),
        (21, "a" * 1_000_000),
        (22, "token" + " " * 500_000),
    ]
    result_rows = find_secrets(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(rows)
    for row in result_rows:
        assert [
            finding[:3] for finding in row.secrets if finding.kind in STRONG_KINDS
        ] == reference_strong_findings(row.text)


def test_empty_table(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_plan_includes_key_in_assignment_span(spark, tmp_path):
    cases = [
        (
            f'é😀 token = "{"0f" * 20}"',
            (1, 0, 1),
            "assign:3:52,hex:12:52",
            "assign:3:52,hex:12:52",
        ),
        (
            f"API_KEY:{FAKE_ACCESS_KEY_ID} pwd=tiny",
            (1, 1, 0),
            "assign:0:28,access:8:28",
            "assign:0:28,access:8:28,password:33:37",
        ),
        (
            "git://token:madeup123@db.invalid",
            (1, 0, 0),
            "assign:6:21",
            "assign:6:21,account:6:11,endpoint:22:32",
        ),
        (None, (0, 0, 0), "", ""),
    ]
    docs = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_row_counts(plans.secret_scan(spark, str(tmp_path))) == Counter(
        (doc_id, *counts, sha256(strong_spans.encode()).hexdigest(), all_spans)
        for doc_id, (_, counts, strong_spans, all_spans) in enumerate(cases)
    )


def test_plan_matches_reference_on_dataset(spark, data_dir, stored_rows):
    expected = Counter()
    for doc_id, text in stored_rows:
        strong_findings = reference_strong_findings(text, whole_matches=True)
        strong_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in strong_findings
        )
        counts = Counter(kind for kind, _, _ in strong_findings)
        weak_findings = [
            finding[:3]
            for finding in reference_all_findings(text)
            if finding[0] not in STRONG_KINDS
        ]
        all_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(
                strong_findings + weak_findings, key=lambda span: span[1]
            )
        )
        expected[
            doc_id,
            *(counts[kind] for kind in STRONG_KINDS),
            sha256(strong_spans.encode()).hexdigest(),
            all_spans,
        ] += 1
    assert collect_row_counts(plans.secret_scan(spark, data_dir)) == expected
