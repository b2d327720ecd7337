"""Generate a small feed in which nearly every row is an edge case. All data, including corrupted text, is synthetic."""

import json
import random
from decimal import Decimal

from tests.tables import at_hour, make_delivery, message

# One hot key accounts for a third of the rows. The last two IDs sort differently by code point and by UTF-16 code unit.
IDS = ["hot"] * 9 + [
    "",
    " ",
    "a",
    "A",
    "a ",
    "7",
    "007",
    "é",
    *(f"job-{n}" for n in range(8)),
    "～",
    "😀",
]
TITLES = [
    None,
    "",
    " ",
    "Data Engineer",
    "Data Engineer",
    " data engineer",
    "DATA-ENGINEER",
    "Ingénieur",
    'a "b"\\',
]
PLACES = [None, "", "  ", "Remote", "remote ", "São Tomé", "Town, Land"]
COMPANIES = [
    None,
    "",
    " ",
    "--",
    "..",
    "Abc",
    "Abd",
    "ABC!",
    "Quux Media",
    "Quux Mediaa",
    "Quuz Mediaa",
    "Qüux media",
]
TIMES = [
    *(
        None,
        "",
        "n/a",
        "03/04/2026",
        "2026-02-30",
        "2026-13",
        "20260401",
        "2026-04-01T10:00",
        "2026-4-1",
    ),
    *(
        "2026",
        "2026-04",
        "2026-04-01",
        " 2026-04-01 10:00:00 ",
        "2026-04-01T10:00:00Z",
        "1970-01-01T00:00:00Z",
    ),
    *(
        "2026-04-01T12:00:00+02:00",
        "2026-04-03T23:59:59.1234567-05:30",
        "2026-04-04T10:00:00",
        "2031-01-01",
    ),
]
TEXTS = [
    *(
        None,
        "",
        "Python, sql and (AWS)",
        "NoSQL PySpark JavaScript python3 aws_cli éSQL Javaé",
        "Spark-SQL\nPL/SQL",
    ),
    *(
        "<b>JAVA</b> C++ dev, ASP.NET, R&D",
        ".NET and power  bi; Power BI ++",
        "𝒜SQL",
        "word " * 15_000 + "Spark",
    ),
]
URLS = [
    None,
    "",
    " ",
    "https://a.example/1",
    " https://a.example/1",
    "https://A.example/1",
    "https://a.example/2",
]
SALARIES = [
    None,
    0.0,
    -5.0,
    12.3456785,
    40_000.0,
    40_000.0,
    55_000.5,
    90_000.0,
    1e20,
    1e40,
]
CURRENCIES = [None, "", " ", "USD", " usd", "EUR"]
COUNTRIES = [None, "", " ", "za", "za", "ZA ", "us", "unknown", "a/b=c"]
SKILLS = [
    None,
    "",
    " ",
    "SQL",
    " sql",
    "Python",
    "Spark",
    "AWS ",
    "java",
    "Élixir",
    "a|b",
    7,
]
WRONG_TYPES = [5, True, "5", "true", [1], {"k": "v"}]
NOT_OBJECTS = [
    None,
    "",
    "  ",
    "junk",
    "null",
    "12",
    "true",
    '"ping"',
    "[]",
    "[1,2]",
    "{}",
    "<p>\nBad gateway\r\n</p>",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _FeedGenerator(seed)
    runs = generator.poll_runs()
    return {
        "job_messages": generator.topic(generator.job_payload, 300, first_hour=0),
        "skill_messages": generator.topic(
            generator.skill_payload, 200, first_hour=-24 * 26
        ),
        "silver_jobs": generator.silver(),
        "jobs_gold": generator.gold(),
        "poll_runs": runs,
        "api_responses": generator.responses(runs),
        "sink_commits": generator.commits(),
        "dump_lines": generator.dump_lines(),
        "legacy_files": generator.advert_files(),
        "skill_terms": [
            {"term": term, "skill": skill}
            for term in (
                "",
                "SQL",
                "sql",
                "C++",
                ".NET",
                "R",
                "Power BI",
                "++",
                "spark-sql",
                "aws_cli",
                "ÉSQL",
            )
            for skill in (term.upper(), "Any", "Any")
        ],
    }


class _FeedGenerator(random.Random):
    def job(self) -> dict:
        """Generate a job record. Half use one of two fixed states, so many deliveries are no-op updates."""
        rng = self if self.random() < 0.5 else random.Random(self.randrange(2))
        return {
            "title": rng.choice(TITLES),
            "location": rng.choice(PLACES),
            "published": rng.choice(TIMES),
            "description": rng.choice(TEXTS),
            "application_url": rng.choice(URLS),
            "has_remote": rng.choice([None, True, False]),
            "salary_min": rng.choice(SALARIES),
            "salary_max": rng.choice(SALARIES),
            "salary_currency": rng.choice(CURRENCIES),
            "company": rng.choice([None, *({"name": name} for name in COMPANIES)]),
        }

    def json_job(self) -> dict:
        job = {"id": self.choice([*IDS, 7, None])} | self.job()
        if self.random() < 0.3:
            job[self.choice([*job, "employment_type", "ID", "odd key.`"])] = (
                self.choice(WRONG_TYPES)
            )
        if self.random() < 0.1:
            job["company"] = {"name": self.choice(WRONG_TYPES), "domain": "a.example"}
        return self.thinned(job, 0.03)

    def thinned(self, record: dict, drop_rate: float) -> dict:
        return {
            key: value for key, value in record.items() if self.random() > drop_rate
        }

    def text(self, value: object, indent: int | None = None) -> str:
        """Serialise ``value`` to JSON, occasionally truncating the output."""
        serialised = json.dumps(
            value,
            separators=(",", ":"),
            ensure_ascii=self.random() < 0.5,
            indent=indent,
        )
        return (
            serialised[: -self.randrange(1, 40)] if self.random() < 0.08 else serialised
        )

    def job_payload(self) -> str | None:
        wrapped_jobs = [
            [self.json_job(), self.json_job()],
            [self.json_job(), 5, None, json.dumps(self.json_job()), self.json_job()],
            {"data": [None, self.json_job()]},
            {"data": self.json_job()},
            self.text(self.json_job()),
        ]
        edge_cases = [
            self.choice(NOT_OBJECTS),
            self.text(self.choice(wrapped_jobs)),
            self.text(self.json_job(), indent=1),
        ]
        return (
            self.choice(edge_cases)
            if self.random() < 0.3
            else self.text(self.json_job())
        )

    def skill_payload(self) -> str | None:
        skills = self.choices(SKILLS, k=self.randrange(4))
        event = {
            "job_id": self.choice([*IDS, 7, None]),
            "title": self.choice(TITLES),
            "skills": self.choice([skills] * 6 + [None, "SQL"]),
            "timestamp": self.choice(
                [
                    None,
                    "1775000000",
                    at_hour(24).timestamp(),
                    at_hour(24).timestamp() - 0.001,
                    -0.5,
                ]
            ),
        }
        return (
            self.choice(NOT_OBJECTS)
            if self.random() < 0.1
            else self.text(self.thinned(event, 0.05))
        )

    def topic(self, make_payload, count: int, first_hour: int) -> list[dict]:
        """Generate messages arriving on six-hour boundaries, to produce ties and gaps of exactly one or two days."""
        hours = sorted(self.randrange(first_hour, 24 * 12, 6) for _ in range(count))
        offsets = sorted(self.sample(range(2 * count), count))
        rows = [
            message(offset, make_payload(), hour, self.choice([0, 0, 5]))
            for offset, hour in zip(offsets, hours)
        ]
        return sorted(rows, key=lambda row: (row["arrived_at"], row["partition_id"]))

    def silver(self) -> list[dict]:
        rows = [
            make_delivery(
                i,
                self.choice(IDS),
                self.randrange(0, 24 * 70, 36),
                country=self.choice(COUNTRIES),
            )
            | self.job()
            for i in range(300)
        ]
        return rows + self.choices(rows, k=30) + [rows[0]] * 30

    def gold(self) -> list[dict]:
        decimal_salaries = [
            None if salary is None else Decimal(f"{salary:.6f}")
            for salary in SALARIES[:-1]
        ]
        return [
            {
                "id": job_id,
                "job_title": self.choice(TITLES[1:]),
                "location_name": self.choice(PLACES),
                "published": self.choice(
                    [
                        None,
                        at_hour(10),
                        at_hour(-62),
                        at_hour(82),
                        at_hour(82.001),
                        at_hour(-24 * 9),
                        at_hour(-24 * 30_000),
                    ]
                ),
                "job_description": self.choice(TEXTS),
                "application_url": self.choice(URLS + [None] * 10),
                "company_name": self.choice(COMPANIES),
                "salary_min": self.choice(decimal_salaries),
                "salary_max": self.choice(decimal_salaries),
                "salary_currency": self.choice(CURRENCIES),
                "updated_at": self.choice(
                    [None, at_hour(-5), at_hour(-5), at_hour(10_000)]
                ),
            }
            for job_id in [*sorted(set(IDS))[::2], *(f"old-{n}" for n in range(150))]
        ]

    def poll_runs(self) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "started_at": at_hour(self.randrange(10)),
                "search_title": self.choice([None, "data engineer"]),
                "countries": self.choice([None, None, "", " ,", "us", " ZA,us ,,za"]),
                "max_pages": self.choice([None, None, 0, 1, 2, 9]),
            }
            for run_id in range(60)
        ]

    def responses(self, runs: list[dict]) -> list[dict]:
        def make_body() -> str | None:
            items = [
                self.choice([self.json_job()] * 8 + [None, 5, "five", [5]])
                for _ in range(self.randrange(3))
            ]
            pagination = self.choice(
                [
                    None,
                    *(
                        {"next_page": cursor}
                        for cursor in (None, "", "b", "b", "c", "c")
                    ),
                ]
            )
            page = {
                "data": self.choice([items] * 20 + [None, {}]),
                "pagination": pagination,
            }
            return (
                self.choice(NOT_OBJECTS)
                if self.random() < 0.04
                else self.text(self.thinned(page, 0.05))
            )

        attempts = [
            {
                "run_id": run["run_id"],
                "country": country,
                "page_cursor": cursor,
                "requested_at": at_hour(self.randrange(22, 26)),
                "elapsed_ms": self.choice([None, 5, 5, self.randrange(900)]),
                "status": self.choice(
                    [200] * 20 + [None, 204, 404, 429, 500, 501, 503] + [504] * 8
                ),
                "body": make_body(),
            }
            for run in runs
            for country in ("ZA", "US", "za")
            for cursor in (None, "", "b", "c")
            for _ in range(self.choice([1, 3, 3, 7]) if country.isupper() else 1)
        ]
        return [
            attempt | {"response_id": response_id}
            for response_id, attempt in enumerate(attempts)
        ]

    def commits(self) -> list[dict]:
        return [
            {
                "sink": self.choice(["gold", "Gold", ""]),
                "partition_id": self.choice([0, 0, 5, 9]),
                "committed_at": at_hour(self.randrange(-12, 24 * 13, 12)),
                "next_offset": self.randrange(600),
            }
            for _ in range(200)
        ]

    def dump_lines(self) -> list[dict]:
        file_names = [
            "a.json",
            "B.json",
            "a b+%41.json",
            "é*.json",
            "_a:b.json",
            "../.json",
            "c.JSON",
            "d.json.part",
        ]
        return [
            {
                "file_name": file_name,
                "line_no": line_no,
                "line_text": (self.job_payload() or "").replace("\n", ""),
            }
            for file_name in file_names
            for line_no in self.sample(range(1, 30_000), 25)
        ]

    def advert_files(self) -> list[dict]:
        def make_advert() -> dict:
            area = self.choice(
                [
                    [],
                    ["Land"],
                    ["Land", None, "Town"],
                    ["Land", "Town", "Town"],
                    ["Isle", "Town"],
                ]
            )
            record = {
                "id": self.choice([None, "hot", *(f"ad-{n}" for n in range(60))]),
                "title": self.choice(TITLES),
                "description": self.choice(TEXTS[:-1]),
                "created": self.choice(TIMES + ["2026-04-01T10:00:00Z"] * 10),
                "redirect_url": self.choice(URLS),
                "salary_min": self.choice([None, 0, 40_000]),
                "latitude": self.choice([None, 1, -33.9]),
                "longitude": self.choice([None, 18.4, 0.25]),
                "location": self.thinned(
                    {"area": area, "display_name": self.choice(PLACES)}, 0.1
                ),
                "company": {"display_name": self.choice(COMPANIES)},
                "category": {
                    "tag": self.choice([None, "unknown", "data-jobs", "it-jobs"])
                },
                self.choice(["extra", "Extra", "VOID", "odd key.`"]): self.choice(
                    [None, *WRONG_TYPES]
                ),
            }
            return self.thinned(record, 0.1)

        json_arrays = [
            self.text([make_advert() for _ in range(8)], indent=2) for _ in range(16)
        ]
        texts = [
            *json_arrays,
            "[]",
            "",
            "junk",
            json.dumps(make_advert()),
            json.dumps([make_advert(), 5, None, make_advert()]),
        ]
        files = [
            {"file_name": f"ads {i}.json", "file_text": text}
            for i, text in enumerate(texts)
        ]
        return [
            *files,
            {"file_name": "z.txt", "file_text": json.dumps([make_advert()])},
        ]
