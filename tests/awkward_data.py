"""Small synthetic test dataset covering data quality issues and key skew."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from citeweave.sources import tables

SCHEMAS = {
    "papers": tables.PAPERS_SCHEMA,
    "labeled_pairs": tables.LABELED_PAIRS_SCHEMA,
    "candidate_pairs": tables.CANDIDATE_PAIRS_SCHEMA,
    "pair_reports": tables.PAIR_REPORTS_SCHEMA,
    "paper_revisions": tables.PAPER_REVISIONS_SCHEMA,
    "paper_lines": tables.LINES_SCHEMA,
    "labeled_lines": tables.LINES_SCHEMA,
    "candidate_lines": tables.LINES_SCHEMA,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
HUB_IDS = (0, 1, -5)
IDS = (*HUB_IDS, *range(2, 60), 2**63 - 1, -(2**63))
CHAIN_IDS = range(1000, 1045)
UNKNOWN_IDS = (777, 778)
WORDS = "graph Graph walk, cut The of the, don't 𝒩 é é 圖論 x1 a\xa0b node edge rank".split(
    " "
)
SEPARATORS = (" ", " ", " ", "  ", "\t", "\n", "\x0b", " ")
AUTHOR_NAMES = ("Ann", " Ann", "ann ", "Bob", "", " and", "The", "Cy Ø")
JOURNALS = (None, "", " ", "Phys Rev", " phys rev ", "Journal of Graphs")


def to_arrow_table(table_name: str, rows) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, **rows_by_table) -> str:
    """Write all tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "papers": _generate_papers(rng),
        "labeled_pairs": _generate_labeled_pairs(rng),
        "candidate_pairs": _generate_candidate_pairs(rng),
        "pair_reports": _generate_reports(rng),
        "paper_revisions": _generate_revisions(rng),
        "paper_lines": list(enumerate(_generate_paper_lines(rng))),
        "labeled_lines": list(enumerate(_generate_pair_lines(rng, labelled=True))),
        "candidate_lines": list(enumerate(_generate_pair_lines(rng, labelled=False))),
    }


def generate_learnable_tables(
    seed: int = 7, num_groups: int = 12, group_size: int = 15
) -> dict[str, list]:
    """Extend the edge-case tables with a majority of rows that carry a learnable signal.

    The added papers form research groups that share vocabulary and cite within the group.
    """
    rng = random.Random(seed)
    data = generate_edge_case_tables(seed)
    paper_ids = range(10_000, 10_000 + num_groups * group_size)
    for paper_id in paper_ids:
        group = paper_id % num_groups
        words = [f"topic{group}term{n}" for n in range(12)] + WORDS
        title, abstract = (" ".join(rng.choices(words, k=length)) for length in (6, 30))
        authors = f"Head {group}, Member {rng.randrange(40)}"
        journal = rng.choice(JOURNALS)
        data["papers"].append(
            (paper_id, rng.randint(2010, 2023), title, authors, journal, abstract)
        )
        same_group_ids = [
            other_id for other_id in paper_ids if other_id % num_groups == group
        ]
        data["labeled_pairs"] += [
            (paper_id, other_id, 1) for other_id in rng.sample(same_group_ids, 7)
        ]
        data["labeled_pairs"] += [
            (paper_id, other_id, 0) for other_id in rng.sample(paper_ids, 7)
        ]
    return data


def _generate_text(rng: random.Random, max_words: int) -> str | None:
    if rng.random() < 0.12:
        return rng.choice([None, "", " ", "The of"])
    words = rng.choices(WORDS, k=rng.randint(1, max_words))
    return (
        rng.choice(["", " "])
        + "".join(word + rng.choice(SEPARATORS) for word in words)[:-1]
    )


def _generate_paper_fields(rng: random.Random) -> tuple:
    year = rng.choice([None, 0, 2204, *range(2005, 2024)])
    authors = (
        ",".join(rng.choices(AUTHOR_NAMES, k=rng.randint(0, 9)))
        if rng.random() < 0.9
        else None
    )
    return (
        year,
        _generate_text(rng, 9),
        authors,
        rng.choice(JOURNALS),
        _generate_text(rng, 40),
    )


def _generate_papers(rng: random.Random) -> list[tuple]:
    isolated_ids = range(2000, 2012)
    paper_ids = [*IDS, *CHAIN_IDS[:10], *isolated_ids, *[None] * 15, *[3] * 12, 0, 4]
    papers = [(paper_id, *_generate_paper_fields(rng)) for paper_id in paper_ids]
    same_title_papers = [
        (paper_id, 2010, "Graph cut rank node", "Ann", None, None)
        for paper_id in (*CHAIN_IDS[10:], *range(3000, 3014))
    ]
    return papers + papers[5:8] + same_title_papers


def _generate_pair(rng: random.Random) -> tuple[int, int]:
    node_ids = [*IDS, *UNKNOWN_IDS]
    src = rng.choice(node_ids)
    dst = rng.choice(HUB_IDS if rng.random() < 0.45 else node_ids)
    return (src, dst) if rng.random() < 0.85 else (dst, src)


def _generate_labeled_pairs(rng: random.Random) -> list[tuple]:
    pairs = [
        (*_generate_pair(rng), rng.choice([1] * 12 + [0] * 7 + [-1, 2]))
        for _ in range(330)
    ]
    chain_pairs = [(paper_id, paper_id + 1, 1) for paper_id in CHAIN_IDS[:-1]]
    self_pairs = [(0, 0, 1), (4, 4, 1), (4, 4, 0), (999, 999, 1)]
    return pairs + chain_pairs + self_pairs + [(7, 8, 1), (7, 8, 0), (7, 8, 1)] * 8


def _generate_candidate_pairs(rng: random.Random) -> list[tuple]:
    chain_pairs = [(CHAIN_IDS[0], paper_id) for paper_id in CHAIN_IDS[:7]]
    edge_cases = [
        (0, 0),
        (0, 1),
        (1, -5),
        (5555, 5555),
        (5555, 2),
        (CHAIN_IDS[3], 0),
        (2000, 2001),
    ]
    return (
        [_generate_pair(rng) for _ in range(90)]
        + chain_pairs
        + edge_cases
        + [(9, 10)] * 15
    )


def _generate_reports(rng: random.Random) -> list[tuple]:
    delay_seconds = (-30, 0, 45, 45, 86_400, 86_401, 500_000)
    reports = []
    for report_id in range(150):
        observed_at = START + timedelta(
            hours=rng.randrange(0, 72, 4), seconds=rng.choice([-1, 0])
        )
        received_at = observed_at + timedelta(seconds=rng.choice(delay_seconds))
        pair = (11, 12) if report_id % 6 == 0 else _generate_pair(rng)
        reports.append(
            (report_id, observed_at, received_at, *pair, rng.choice([None, 0, 1, 1]))
        )
    reports += rng.choices(reports, k=40)
    rng.shuffle(reports)
    return reports


def _generate_revisions(rng: random.Random) -> list[tuple]:
    revisions = []
    for revision_id in range(40):
        paper_id = rng.choice([0, 3, 4, 7, 20, 21, 22, 23, 24, 25, 777, 9000])
        is_withdrawn = rng.random() < 0.3
        record = (None,) * 5 if is_withdrawn else _generate_paper_fields(rng)
        revised_at = START + timedelta(days=rng.randrange(3))
        revisions.append((revision_id, revised_at, is_withdrawn, paper_id, *record))
    return revisions + revisions[::7]


def _generate_paper_lines(rng: random.Random) -> list[str]:
    valid_lines = [
        f'{paper_id},{rng.randint(2000, 2009)},"{" ".join(rng.choices(WORDS, k=5))}","Ann, Bob",J,'
        f'"say \\"{rng.choice(WORDS)}\\" again"'
        for paper_id in range(12)
    ]
    malformed_lines = [
        "",
        "   ",
        "id,year,title,authors,journal,abstract",
        '12,bad,t,,"",x',
        "13",
        "#,1,t",
    ]
    return (
        valid_lines
        + malformed_lines
        + ["+14,99999999999, t ,a,j,x,extra,fields", "1.5,2001,t", ",,,,,", "\t"]
    )


def _generate_pair_lines(rng: random.Random, labelled: bool) -> list[str]:
    valid_lines = [
        f"{rng.randrange(16)} {rng.randrange(16)}"
        + (f" {rng.randrange(2)}" if labelled else "")
        for _ in range(80)
    ]
    format_cases = [
        "",
        "# note",
        "src dst label",
        "1",
        "1 2",
        "1 2 x",
        "1 2 1.0",
        "1\t2\t1",
        " 1 2 1",
    ]
    numeric_cases = [
        "+1 -2 -1",
        "1 2 2147483648",
        f"{2**63} 2 1",
        f"{-(2**63)} 007 1",
        "١ 2 1",
    ]
    return (
        valid_lines
        + format_cases
        + numeric_cases
        + ["1  2  1", "1 2 1 ", "1 2 1 more", "1,2,1", "1 2 1\r"]
    )
