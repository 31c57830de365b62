"""Small synthetic input tables with many ties, blanks, unusual strings and boundary values."""

import json
import random

from rolewatch import schemas
from tests.support import at, assign_row_ids

COMPANIES = [
    "",
    None,
    "acme",
    "northwind",
    "northwinds",
    "northwand",
    "nörthwand",
    "a|b",
    "a",
]
TITLES = [
    "Data Engineer",
    "Sr BI Lead",
    "ML engineer (Remote)",
    "Analytics Engineer II",
    "数据",
    " ",
    "",
    None,
]
LOCATIONS = ["Remote", "São Paulo", "austin, tx", "", None]
SKILLS = [
    "SQL",
    "sql",
    " SQL ",
    "\tSQL",
    "C++",
    "C",
    ".NET",
    "Golang",
    "Go",
    "É",
    "😀",
    "～",
    "",
    None,
]
SALARIES = [
    None,
    None,
    0.0,
    9.7,
    55.0,
    19_999.0,
    20_000.0,
    100_000.0,
    100_001.0,
    1e6,
    2.5e7,
    -5.0,
]
PHRASES = [
    "Uses C++, golang and SQL.",
    "<p>hybrid</p>",
    "3+ years, 10 Years",
    "$40 - $50 per hour",
    "$90k–$120K",
    "$1,0000 to $100,000",
    "$99,999  to$1,000,000,00",
    "on-site 50%s",
    "😀" * 8001,
    " ",
]
TIMESTAMPS = [
    "2025-03-09T02:30:00",
    "2025-03-09T23:59:59.999999-05:00",
    "2025-03-11T00:00:00Z",
    "soon",
    None,
]
PAYLOADS = [
    '{"MatchedObjectDescriptor": {"PositionRemuneration": [{"RateIntervalCode": "PH"}]}}',
    '{"MatchedObjectDescriptor": {"PositionRemuneration": [{"RateIntervalCode": "\\u0050H"}]}}',
    '{"MatchedObjectDescriptor": {"PositionRemuneration": [{"RateIntervalCode": "PH"}]}',
    '{"MatchedObjectDescriptor": {"PositionRemuneration": [{}, {"RateIntervalCode": "PH"}]}}',
    '["PH"]',
    None,
]


class AdversarialTableGenerator:
    """Samples values from small pools to produce as many kinds of key collisions and ties as possible."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def some(self, values: list, max_size: int = 4) -> list | None:
        return (
            self.random.choices(values, k=self.random.randint(0, max_size))
            if self.pick(range(8))
            else None
        )

    def role(self) -> dict:
        return {
            "company_norm": self.pick(COMPANIES),
            "title_norm": self.pick(
                ["analyst", "b|analyst", "engineer", "lead", "tester", ""]
            ),
            "location_norm": self.pick(["remote", "austin", "oslo", ""]),
        }

    def key(self) -> str:
        return "|".join(part or "unknown" for part in self.role().values())

    def moment(self):
        day = self.pick([0, 1, 2, 30, 31, 59, 66, 67, 67, 68, 69])
        return at(
            day, hours=self.pick([0, 2.5, 12]), microseconds=self.pick([0, 0, -1])
        )

    def advert(self) -> dict:
        phrases = self.some(PHRASES, 3)
        salaries = self.pick([SALARIES, SALARIES, [None]])
        return {
            **self.role(),
            "source": self.pick(["adzuna", "usajobs", "ats:lever"]),
            "source_posting_id": self.pick(["", "😀", "～", *map(str, range(60))]),
            "company": self.pick(["Acme", "acme ", "The Co., Inc", "", None]),
            "title": self.pick(TITLES),
            "location": self.pick(LOCATIONS),
            "url": self.pick([None, f"https://jobs.example/{self.random.random()}"]),
            "description": phrases if phrases is None else " ".join(phrases),
            "remote": self.pick([True, False, None]),
            "salary_min": self.pick(salaries),
            "salary_max": self.pick(salaries),
        }

    def posting(self) -> dict:
        ingested_at = self.moment()
        loaded_at = self.pick(
            [
                ingested_at,
                ingested_at + (at(hours=4) - at()),
                max(ingested_at, self.moment()),
            ]
        )
        return self.advert() | {
            "ingested_at": ingested_at,
            "loaded_at": loaded_at,
            "raw_payload": self.pick(PAYLOADS),
        }

    def damaged(self, document) -> str | None:
        text = json.dumps(document)
        return self.pick(
            [text] * 12 + [text[:-1], text + "]", "{}", "[]", "null", "", None]
        )

    def message(self, offset: int) -> dict:
        extra = self.pick(
            [{}, {"team": "x", "floor": None}, {"tags": [1], "Team": False}]
        )
        text = self.damaged(
            self.advert()
            | {"ingested_at": self.pick(TIMESTAMPS), "raw_payload": {"a": [1]}}
            | extra
        )
        value = None if text is None else text.encode()
        return {
            "msg_partition": offset % 3,
            "msg_offset": offset // 3,
            "published_at": at(),
            "msg_value": value,
        }

    def record(self, source: str) -> dict:
        posting = self.advert()
        timestamp = self.pick(TIMESTAMPS)
        title = posting["title"]
        location = posting["location"]
        text = posting["description"]
        descriptions = {
            "descriptionPlain": self.pick([text, "", " "]),
            "description": text,
            "content": text,
        }
        usajobs_descriptor = {
            "PositionTitle": title,
            "OrganizationName": posting["company"],
            "PositionLocation": self.pick([None, [{"LocationName": location}]]),
            "PositionRemuneration": self.some(
                [{"MinimumRange": "1,0"}, {"MaximumRange": 5e4}, None], 2
            ),
            "PublicationStartDate": timestamp,
        }
        source_fields = {
            "adzuna": {
                "company": {"display_name": posting["company"]},
                "salary_min": posting["salary_min"],
            },
            "usajobs": {
                "MatchedObjectId": self.pick([7, None]),
                "MatchedObjectDescriptor": usajobs_descriptor,
            },
            "greenhouse": {"location": {"name": location}, "updated_at": timestamp},
            "lever": {
                "text": title,
                "categories": {"location": location},
                "createdAt": self.pick([17, "17", "x"]),
            },
            "ashby": {
                "location": location,
                "isRemote": posting["remote"],
                "jobUrl": "",
                "applyUrl": posting["url"],
            },
        }
        return (
            {
                "id": self.pick([1, "1", 2**40, None]),
                "title": title,
                "created": timestamp,
            }
            | descriptions
            | source_fields[source]
        )

    def response(self, response_id: int, source: str) -> dict:
        records = [self.record(source) for _ in range(self.pick([0, 1, 2, 3, 4]))]
        envelope = {
            "results": records,
            "jobs": records,
            "SearchResult": {"SearchResultItems": records},
        }
        return {
            "response_id": response_id,
            "polled_at": at(self.pick([69, 70])),
            "status": self.pick([200] * 12 + [399, 400, None]),
            "body": self.damaged(records if source == "lever" else envelope),
            "source": source,
            "run_id": self.pick(range(12)),
            "keyword": self.pick("abc"),
            "page": self.pick([1, 1, 2, 3, 4]),
            "ats": source,
            "slug": self.pick(["a", "b", ""]),
        }

    def extraction(self) -> dict:
        return {
            "posting_key": self.key(),
            "skills": self.some(SKILLS, 9),
            "seniority": self.pick(["senior", "Senior", "unknown", "", None]),
            "remote_type": self.pick(["remote", "REMOTE", "unknown", None]),
            "role_category": self.pick(
                ["Data Engineer", "Analytics Engineer", "BI", "Other", "bi", None]
            ),
            "min_years_experience": self.pick([None, None, -1]),
            "extracted_at": at(self.pick([31, 67])).replace(tzinfo=None),
        }

    def score(self) -> dict:
        return {
            "posting_key": self.key(),
            "fit_score": self.pick([-5, 0, 50, 100, 101]),
            "verdict": self.pick([*schemas.VERDICTS, "Strong", None]),
            "reason": self.pick(["😀", "～", None]),
            "scored_at": at(self.pick([1, 2])).replace(tzinfo=None),
        }

    def profile(self, profile_id: int) -> dict:
        return {
            "profile_id": profile_id,
            "target_titles": self.some(TITLES),
            "core_stack": self.some(SKILLS),
            "seniority": self.some(["SENIOR", "unknown", "", None]),
            "salary_floor_usd": self.pick([None, 100_000]),
            "locations": self.some(LOCATIONS),
            "dealbreakers": self.some(["Per Hour", "", None], 2),
        }

    def tables(self) -> dict[str, list[dict]]:
        providers = ["greenhouse", "lever", "ashby"]
        boards = [
            (ats, slug)
            for ats in [*providers, "Lever", None]
            for slug in ("a", "a", "b", "", None)
        ]
        return {
            "job_postings": assign_row_ids(self.posting() for _ in range(900)),
            "posting_messages": [self.message(offset) for offset in range(200)],
            "search_responses": [
                self.response(n, self.pick(["adzuna", "usajobs"])) for n in range(150)
            ],
            "board_responses": [
                self.response(n, self.pick(providers)) for n in range(60)
            ],
            "company_boards": [
                {
                    "board_id": board_id,
                    "name": self.pick(["Acme", "ACME Inc", None]),
                    "ats": ats,
                    "slug": slug,
                }
                for board_id, (ats, slug) in enumerate(boards)
            ],
            "job_enrichment": [self.extraction() for _ in range(250)],
            "job_fit": [self.score() for _ in range(150)],
            "skill_aliases": [
                {"alias": self.pick(SKILLS), "canonical": self.pick(SKILLS)}
                for _ in range(10)
            ],
            "candidate_profiles": [self.profile(profile_id) for profile_id in range(8)],
        }
