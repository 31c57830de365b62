"""The form that a model's reply must have: told to the model as a JSON schema, and checked on what comes back."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolewatch import schemas
from rolewatch.functions.json_text import is_json_object, json_field_types, parse_json

YEARS_RANGE = (0, 99)
_INTEGER_RANGE = (-(2**31), 2**31 - 1)


@dataclass(frozen=True)
class ReplyField:
    """A field's JSON schema, and its test as a function of the kind of JSON given and the value read from it."""

    schema: Mapping[str, object]
    accepts: Callable[[Column, Column], Column]


def _enum_field(labels: Sequence[str]) -> ReplyField:
    return ReplyField(
        {"type": "string", "enum": list(labels)}, lambda _, value: value.isin(*labels)
    )


def _integer_field(
    meaning: str, bounds: tuple[int, int], optional: bool = False
) -> ReplyField:
    kinds = ["integer", "null"] if optional else "integer"
    return ReplyField(
        {
            "type": kinds,
            "minimum": bounds[0],
            "maximum": bounds[1],
            "description": meaning,
        },
        lambda kind, value: value.between(*bounds) | ((kind == "VOID") & optional),
    )


def _years_field(bounds: tuple[int, int]) -> ReplyField:
    return _integer_field("the fewest years asked for, or null", bounds, optional=True)


def _reason_field(has_content: Callable[[Column], Column]) -> ReplyField:
    return ReplyField(
        {"type": "string", "description": "one sentence that explains the score"},
        lambda kind, value: (kind == "STRING") & has_content(value),
    )


@dataclass(frozen=True)
class ReplyForm:
    """The fields of a reply, and the ``columns`` that they are read into.

    An ``exact`` reply is one complete JSON object with just these fields. Otherwise text around the object, further
    fields and the absence of one that may be null are forgiven.
    """

    columns: StructType
    fields: Mapping[str, ReplyField]
    exact: bool = False

    def exactly(self, **fields: ReplyField) -> "ReplyForm":
        """The exact kind of this form, with other rules for some of its fields."""
        return replace(self, fields={**self.fields, **fields}, exact=True)

    def json_schema(self) -> dict:
        """The form as a JSON schema."""
        properties = {name: dict(field.schema) for name, field in self.fields.items()}
        return {
            "type": "object",
            "properties": properties,
            "required": list(properties),
            "additionalProperties": False,
        }

    def parsed(self, reply: Column) -> Column:
        """The reply as a struct."""
        return parse_json(_strip_json_preamble(reply), self.columns)

    def accepts(self, reply: Column) -> Column:
        """True if every field is as asked for; never null."""
        kinds = json_field_types(_strip_json_preamble(reply), list(self.fields))
        values = self.parsed(reply)
        tests = [
            field.accepts(kinds[name], values[name])
            for name, field in self.fields.items()
        ]
        if self.exact:
            tests += [
                is_json_object(reply),
                F.sort_array(F.json_object_keys(reply)) == F.lit(sorted(self.fields)),
            ]
        return reduce(and_, tests).eqNullSafe(True)


def _strip_json_preamble(reply: Column) -> Column:
    # Models like to wrap their JSON in a code fence or a sentence. The parser stops at the object's end.
    return F.substr(reply, F.regexp_instr(reply, F.lit(r'\{\s*"')))


EXTRACTION_REPLY = ReplyForm(
    schemas.EXTRACTION,
    {
        "skills": ReplyField(
            {
                "type": "array",
                "items": {"type": "string"},
                "description": "the usual short name of every tool or technology named; no soft skills",
            },
            lambda kind, value: kind.isin("ARRAY<STRING>", "ARRAY<VOID>")
            & F.forall(value, F.isnotnull),
        ),
        "seniority": _enum_field(schemas.SENIORITIES),
        "remote_type": _enum_field(schemas.REMOTE_TYPES),
        "role_category": _enum_field(schemas.ROLE_CATEGORIES),
        "min_years_experience": _years_field(YEARS_RANGE),
    },
)

FIT_REPLY = ReplyForm(
    schemas.FIT,
    {
        "fit_score": _integer_field("how well the job fits", schemas.FIT_SCORE_RANGE),
        "verdict": _enum_field(schemas.VERDICTS),
        "reason": _reason_field(lambda text: text.rlike(r"\S")),
    },
)

# Exact forms without a view on what is plausible: any whole number of years, and any reason that is not empty.
TYPED_EXTRACTION_REPLY = EXTRACTION_REPLY.exactly(
    min_years_experience=_years_field(_INTEGER_RANGE)
)
TYPED_FIT_REPLY = FIT_REPLY.exactly(reason=_reason_field(lambda text: text != ""))
