"""Offline model stubs for dry runs, to test retries, validation and storage at no cost.

They only exercise the inference code path. Their responses are not meant to be accurate.
"""

import hashlib
import json
import re

from rolewatch import schemas
from rolewatch.inference.calls import CallLimits

UNTHROTTLED_LIMITS = CallLimits(
    calls_per_minute=None, rows_per_commit=None, sleep=lambda seconds: None
)


class FlakyDigestModel:
    """Returns the MD5 digest of the prompt, with deterministic failures to exercise retries.

    A digest that starts with 0 always fails, with 1 fails twice, and with 2 fails once.
    """

    _FAILURES = {"0": float("inf"), "1": 2, "2": 1}

    def __init__(self):
        self._failing, self._failures = None, 0

    def __call__(self, prompt: str) -> str:
        digest = hashlib.md5(prompt.encode()).hexdigest()
        failure_count = self._failures if digest == self._failing else 0
        if failure_count < self._FAILURES.get(digest[0], 0):
            self._failing, self._failures = digest, failure_count + 1
            raise ConnectionError("the service is unavailable")
        self._failing = None
        return digest


def keyword_extraction(prompt: str) -> str:
    """Return a stub extraction response, using the first label of each field that matches the posting text."""
    posting = prompt.rpartition("\n\n")[0]

    def match_first_label(labels: tuple[str, ...]) -> str:
        return next(
            (label for label in labels if re.search(rf"(?i)\b{label}\b", posting)),
            labels[-1],
        )

    return json.dumps(
        {
            "skills": sorted(
                set(
                    re.findall(
                        r"\b[A-Z]{3,5}\b", posting.partition("Job description:")[2]
                    )
                )
            ),
            "seniority": match_first_label(schemas.SENIORITIES),
            "remote_type": match_first_label(schemas.REMOTE_TYPES),
            "role_category": match_first_label(schemas.ROLE_CATEGORIES),
            "min_years_experience": min(
                map(int, re.findall(r"\b(\d\d?)\+? years", posting)), default=None
            ),
        }
    )


def tool_overlap_score(prompt: str) -> str:
    """Return a stub scoring response with the percentage of required tools that the job seeker knows."""

    def parse_tools(label: str) -> set[str]:
        match = re.search(rf"(?m)^{label}: (.+)$", prompt)
        return (
            {tool.strip().lower() for tool in match[1].split(";")} if match else set()
        )

    required_tools = parse_tools("Tools")
    matched_tools = required_tools & parse_tools("Known tools")
    score = 100 * len(matched_tools) // len(required_tools) if required_tools else 50
    verdict = "strong" if score >= 75 else "possible" if score >= 50 else "weak"
    reason = f"The job seeker knows {len(matched_tools)} of the {len(required_tools)} tools asked for."
    return json.dumps({"fit_score": score, "verdict": verdict, "reason": reason})
