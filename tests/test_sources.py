"""Tests for scans, mappers, HTTP transport and manually maintained files. All bodies and accounts are synthetic."""

import json
from unittest.mock import Mock
from urllib.error import HTTPError
from urllib.request import Request

import pytest

from rolewatch import schemas
from rolewatch.sources import dimensions, transport
from rolewatch.sources.transport import HttpTransport
from tests.support import START, collect_by_key, make_df, collect_dicts, collect_tuples


def search_responses(spark, *pages, source="adzuna"):
    """Build a responses DataFrame from (run_id, keyword, page, status, body) tuples in request order."""
    columns = ("run_id", "keyword", "page", "status", "body")
    rows = [
        dict(
            zip(columns, page, strict=True),
            response_id=response_id,
            source=source,
            polled_at=START,
        )
        for response_id, page in enumerate(pages)
    ]
    return make_df(spark, rows, schemas.SEARCH_RESPONSES)


def make_response_body(*ids) -> str:
    return json.dumps({"results": [{"id": id_} for id_ in ids]})


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (HTTPError("", 429, "slow down", {}, None), (429, None, None)),
        (HTTPError("", 429, "slow down", {"Retry-After": "7"}, None), (429, None, 7)),
        (
            HTTPError("", 429, "slow down", {"Retry-After": "900"}, None),
            (429, None, 900),
        ),
        (
            HTTPError(
                "", 503, "later", {"Retry-After": "Thu, 02 Jan 2025 00:00:00 GMT"}, None
            ),
            (503, None, 86_400),
        ),
        (TimeoutError(), (None, None, None)),
    ],
)
def test_network_errors_become_failed_responses(monkeypatch, error, reply):
    monkeypatch.setattr(transport, "urlopen", Mock(side_effect=error))
    monkeypatch.setattr(transport, "time", Mock(time=START.timestamp))
    assert transport.send_request(Request("https://boards.example/")) == reply


def test_service_without_credentials_is_logged_and_skipped(spark, caplog):
    assert HttpTransport(spark, connections=1).search_responses(START).isEmpty()
    assert "usajobs has no account" in caplog.text


def test_alias_file_preserves_whitespace_quotes_and_accents(spark, tmp_path):
    path = tmp_path / "aliases.csv"
    path.write_text(
        'alias,canonical\n padded ,Cubérine\n"a, ""b""\nc",C#\n#hash,\n',
        encoding="utf-8",
    )
    assert collect_tuples(dimensions.read_skill_aliases(spark, str(path))) == [
        (" padded ", "Cubérine"),
        ('a, "b"\nc', "C#"),
        ("#hash", None),
    ]


def test_registry_scalars_are_read_verbatim(spark, tmp_path):
    path = tmp_path / "boards.yml"
    path.write_text(
        "# a comment\ncompanies:\n"
        "  - {board_id: 4, name: no, ats: lever, slug: 007, notes: [ignored]}\n"
        "  - {name: null, ats: ashby, slug: 'null'}\n"
        "  - {name: null, ats: ashby, slug: 'null'}\n"
    )
    entries = collect_tuples(dimensions.read_board_registry(spark, str(path)))
    assert entries[0] == (4, "no", "lever", "007")
    assert entries[1][1:] == entries[2][1:] == (None, "ashby", "null")
    assert len({entry[0] for entry in entries} - {None}) == 3


def test_read_profiles_ignores_comments_and_generates_missing_id(spark, tmp_path):
    profile = {
        "_comment": "ignored",
        "core_stack": ["SQL", None, "SQL"],
        "salary_floor_usd": 90_000,
    }
    (tmp_path / "me.json").write_text(json.dumps(profile, indent=2))
    [loaded] = collect_dicts(dimensions.read_profiles(spark, str(tmp_path)))
    assert (loaded["core_stack"], loaded["salary_floor_usd"]) == (
        ["SQL", None, "SQL"],
        90_000,
    )
    assert loaded["profile_id"] is not None


@pytest.mark.parametrize(
    "text", ['{"core_stack": ["SQL"],}', '{"salary_floor_usd": "a lot"}', "{} {}"]
)
def test_malformed_profile_file_raises(spark, tmp_path, text):
    (tmp_path / "profile.json").write_text(text)
    with pytest.raises(Exception, match="Not a JSON object|MALFORMED_RECORD"):
        dimensions.read_profiles(spark, str(tmp_path))


def test_profiles_without_ids_are_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "team.json").write_text(
        json.dumps([{"experience_years": years} for years in (3, 1, 2)])
    )
    profiles = collect_by_key(
        dimensions.read_profiles(spark, str(tmp_path)), "profile_id"
    )
    assert [profiles[key]["experience_years"] for key in sorted(profiles)] == [3, 1, 2]
