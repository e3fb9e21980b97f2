"""A small synthetic edge-case corpus: malformed markup and JSON, ties, nulls and skewed keys."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from prosemill.schemas import TABLE_SCHEMAS
from tests.support import (
    DAMAGED_PAGE,
    ENGLISH_TEXT,
    INDONESIAN_TEXT,
    make_arrow_table,
    make_timestamp,
    make_pdf,
)

WHITESPACE_TOKENS = [*"  \n\n\r\t\x1f\x85\xa0\N{LINE SEPARATOR}", "  ", "\n\n", "\r\n"]
MARKDOWN_TOKENS = [
    *WHITESPACE_TOKENS,
    *"--- # ## ### #### ** * $ [ ] ( ) | |-:| a é 𝑥 <br> Keywords: keywords:".split(),
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    *["\n## ", "\n#### ", "\n|", "|\n", "Gambar 1.", "Gambar ٣.", "Gambar ."],
]
MMD_TOKENS = [
    *WHITESPACE_TOKENS,
    *r"\title{ \TITLE{ \author{ \footnotetext{ \begin{abstract} \end{abstract}".split(),
    *r"\cmd \ { { } }".split(),
    *[
        "*",
        "#",
        "##",
        "```",
        "`",
        "$1",
        "a",
        "é",
        "Keywords:",
        "KEYWORDS:",
        "kata Kunci:",
    ],
]
JSON_VALUES = [
    *"true true false false null 1 -0 2.0 1e2 NaN True 01 [true] [] {}".split(),
    *[
        '"true"',
        '"a\\"b"',
        '"a\nb"',
        "'x'",
        '{"answer": true}',
        '{"a": 1, "a": 2}',
        '"\\x"',
    ],
]
JSON_KEYS = [*['"answer"'] * 3, '"\\u0061nswer"', '"Answer"', '"reasoning"', "answer"]
JSON_TEMPLATES = [
    *["@"] * 10,
    *[
        " @\r\n",
        "\xa0@",
        "@ true",
        "@,",
        "@]",
        "@@",
        '@,"end"]',
        "[@]",
        "```json\n@\n```",
    ],
    *["<output>\n@\xa0</output>", "<output></output>@", "<output>@"],
]
POLL_REPLIES = [
    *['{"status": "queued"}'] * 12,
    '{"status": "completed"}',
    '{"status": "completed", "num_pages": "7"}',
    '{"status": "completed", "num_pages": 7.0}',
    '{"status": "c\\u006fmpleted", "num_pages": 11}',
    '{"status": "error", "error": "lost (page 2)"}',
    '{"status": "error", "status": "queued"}',
    '{"status": "completed"} and more',
    '{"upload": {"status": "completed"}}',
    '{"status": "Completed"}',
    '{"status": "comp',
    None,
]
FILE_NAMES = [
    *["download.pdf"] * 12,
    *"download_1.pdf download_2.pdf download_4.pdf download_01.pdf download_1_1.pdf".split(),
    *"download_3_1.pdf download.PDF .pdf ..pdf _1.pdf .pdf_1 a.tar.pdf a. notes.txt".split(),
    *[
        "a b+c%20[1].pdf",
        "é📄.pdf",
        "a:b.pdf",
        "x" * 300 + ".pdf",
        "download_" + "9" * 30 + ".pdf",
    ],
]
PAGE_TEXTS = [INDONESIAN_TEXT] * 8 + [
    ENGLISH_TEXT,
    "",
    " \xa0\x85",
    "(a) \\ [b]\nendstream\n/Encrypt",
    DAMAGED_PAGE,
]


def generate_text(rng: random.Random, tokens: list[str], max_tokens: int = 30) -> str:
    return "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))


def generate_model_reply(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([None, "", " ", "TRUE", "nope", *JSON_VALUES])
    keys = rng.choices(JSON_KEYS, k=rng.randint(0, 2))
    members = (f"{key}: {rng.choice(JSON_VALUES)}" for key in keys)
    suffix = rng.choice(["}"] * 10 + [",}", ""])
    return rng.choice(JSON_TEMPLATES).replace("@", "{" + ", ".join(members) + suffix)


def _generate_pdf_content(rng: random.Random) -> bytes | None:
    pages = rng.choices(PAGE_TEXTS, k=rng.choice([0, 1, 2, 3, 3, 4, 4, 6]))
    valid_pdf = make_pdf(*pages)
    invalid_pdfs = [
        None,
        b"",
        b"<html>",
        valid_pdf[:-9],
        make_pdf(*pages, trailer=b"/Encrypt 9 0 R "),
    ]
    return rng.choice([valid_pdf] * 15 + [valid_pdf + b"\r\n"] + invalid_pdfs)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(all_rows, len(all_rows))


def build_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_timestamp():
        seconds = rng.choice([0, 0, 0.25, 1, 59, 60, 3600, 7201])
        return make_timestamp(days=rng.choice([0, 0, 1, 3]), seconds=seconds)

    def generate_file_rows(paths: list[str]) -> list[tuple]:
        distinct_paths = dict.fromkeys(paths)
        return [
            (
                path,
                generate_timestamp(),
                rng.randint(0, 999),
                _generate_pdf_content(rng),
            )
            for path in distinct_paths
        ]

    folders = [f"file:/srv/corpus/s{n % 3}/{n}" for n in range(40)] + [
        "file:",
        "/x/",
        "near",
    ]
    scraped_rows = generate_file_rows(
        [f"{rng.choice(folders)}/{rng.choice(FILE_NAMES)}" for _ in range(120)]
    )
    collated_names = rng.sample(FILE_NAMES, 24) + [
        f"paper{number}.pdf" for number in range(60)
    ]
    collated_rows = generate_file_rows(
        [f"file:/srv/corpus/journals/{name}" for name in collated_names]
    )
    collated_rows += [
        (
            f"file:/srv/corpus/journals/long{pages}.pdf",
            make_timestamp(),
            1,
            make_pdf(*["dan"] * pages),
        )
        for pages in (499, 500)
    ]
    collated_paths = [row[0] for row in collated_rows]
    paths = collated_paths + [collated_paths[-5]] * 30
    edge_case_paths = [
        None,
        "",
        " x\n",
        "/a%20b.pdf",
        "file:/a b.pdf",
        "/a%FF+%.pdf",
        "/mnt/b.pdf",
    ]
    job_ids = [f"job-{number}" for number in range(70)] + ["../job", "a/b"]

    def generate_submission_reply() -> str | None:
        accepted_reply = json.dumps({"pdf_id": rng.choice(job_ids + job_ids[:1] * 20)})
        return rng.choice(
            [accepted_reply] * 12
            + [None, '{"pdf_id": 7}', accepted_reply + "x", accepted_reply[:-2]]
        )

    def generate_poll_reply() -> str | None:
        completed_reply = json.dumps(
            {"status": "completed", "num_pages": rng.randint(1, 40)}
        )
        return rng.choice(POLL_REPLIES + [completed_reply] * 6)

    def generate_manifest_rows(count: int, *column_choices: list) -> list[tuple]:
        return [
            (
                row_id,
                rng.randint(1, 3),
                generate_timestamp(),
                rng.choice(paths + edge_case_paths * 4),
                rng.choice([None, 0, 5, 600]),
                *map(rng.choice, column_choices),
            )
            for row_id in rng.sample(range(-5, 1000), count)
        ]

    def generate_body(tokens: list[str]) -> str | None:
        return rng.choice([generate_text(rng, tokens, 60)] * 10 + [None, ""])

    bilingual_text = INDONESIAN_TEXT * 150 + ENGLISH_TEXT * 100
    texts = [
        None,
        "",
        INDONESIAN_TEXT,
        INDONESIAN_TEXT.upper(),
        ENGLISH_TEXT,
        bilingual_text,
        "𝑥" * 14_998 + " yang",
    ]
    error_message = "Error: Failed to process PDF /srv/corpus/a.pdf"
    results = [
        None,
        "",
        error_message,
        "Standard Error",
        ' "a",\r\n\\b\r',
        generate_body(MARKDOWN_TOKENS),
    ]
    header = "pdf_path,page_count,is_relevant,ocr_text\r\n"
    malformed_csv = header + 'a,1,True,"x\n""y"""\r\nb,x,,\r\n' + header + 'c,,,"cut'
    csv_bodies = [None, "", header, malformed_csv]
    return {
        "scraped_files": [
            (row[0], rng.choice([None, "a", "b"]), *row[1:]) for row in scraped_rows
        ],
        "collated_files": collated_rows,
        "model_replies": _with_duplicates(
            rng,
            [
                (
                    n,
                    rng.choice(paths),
                    generate_timestamp(),
                    200,
                    rng.choice([generate_model_reply(rng), "true?"]),
                )
                for n in range(250)
            ],
        ),
        "filter_manifest": generate_manifest_rows(
            150, [True, True, False, None], texts
        ),
        "manifest_csv_files": [
            (f"/m/{n}.csv", make_timestamp(), text) for n, text in enumerate(csv_bodies)
        ],
        "ocr_submissions": _with_duplicates(
            rng,
            [
                (
                    n,
                    rng.choice(paths),
                    generate_timestamp(),
                    "{}",
                    generate_submission_reply(),
                )
                for n in range(220)
            ],
        ),
        "ocr_polls": _with_duplicates(
            rng,
            [
                (
                    n,
                    rng.choice(job_ids + job_ids[1:2] * 30),
                    generate_timestamp(),
                    make_timestamp(),
                    generate_poll_reply(),
                )
                for n in range(450)
            ],
        ),
        "markdown_files": [
            (
                job_id,
                generate_timestamp(),
                rng.choice([200] * 8 + [404, None]),
                generate_body(MARKDOWN_TOKENS),
            )
            for job_id in job_ids[:4] + job_ids[8:]
        ],
        "mmd_files": [
            (job_id, generate_timestamp(), generate_body(MMD_TOKENS))
            for job_id in job_ids
        ],
        "text_manifest": generate_manifest_rows(70, results, results),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
