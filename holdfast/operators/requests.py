"""Validation and scoring of single-account requests, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions import cells, economics
from holdfast.functions.sql import array_of, literal
from holdfast.operators import enrichment
from holdfast.operators.frames import with_sql_columns
from holdfast.operators.scoring import ServedModel, with_reasons
from holdfast.schema import (
    CATEGORY_INPUTS,
    ID,
    INPUTS,
    COLUMN_KINDS,
    NUMERIC_INPUTS,
    VALUE,
)
from holdfast.session import materialise

_NUMERIC_FIELDS = (*NUMERIC_INPUTS, VALUE)
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_broken')"
# Matches a JSON number, or a JSON string containing a plain decimal number.
_NUMBER_PATTERN = literal(
    r'^(?:-?[0-9][0-9.eE+-]*+|"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)")\z'
)


def validate_requests(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Parse each request body into imputed inputs and a lifetime value, and add ``rejection`` (null if valid).

    Categories are normalised to lower-case keys; ``written_<name>`` keeps their trimmed original spelling.
    """
    passthrough_cols = [name for name in requests.columns if name != "corps"]
    number_expr = cells.finite_or_null(
        f"""IF(json RLIKE {_NUMBER_PATTERN}, double(replace(json, '"', '')), NULL)"""
    )
    numbers_expr = (
        f"coalesce(transform(number_texts, json -> {number_expr}), plain_numbers)"
    )
    typed_df = with_sql_columns(
        _parse_requests(requests, passthrough_cols), numbers=numbers_expr
    )
    fields_df = typed_df.selectExpr(
        *passthrough_cols,
        f"{_rejection_reason_expr()} AS rejection",
        *(
            f"get(spellings, {index}) AS written_{name}"
            for index, name in enumerate(CATEGORY_INPUTS)
        ),
        *(
            f"lower(get(spellings, {index})) AS {name}"
            for index, name in enumerate(CATEGORY_INPUTS)
        ),
        *(
            f"get(numbers, {index}) AS {name}"
            for index, name in enumerate(_NUMERIC_FIELDS)
        ),
    )
    return enrichment.impute_by_rules(fields_df, prices)


def get_accepted_inputs(
    requests: DataFrame, prices: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and model inputs of the requests that pass validation.

    The result is materialised before filtering. Otherwise Spark would push the predicate below the JSON parsing
    and re-parse the body for every field.
    """
    validated_df = materialise(
        validate_requests(requests, prices).selectExpr(
            *keep, *INPUTS, "rejection IS NULL AS _accepted"
        )
    )
    return validated_df.filter("_accepted").drop("_accepted")


def score_validated_requests(
    requests: DataFrame, model: ServedModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Score the output of ``validate_requests``: risk, risk band, gain and reasons, but no contact decision."""
    scored_df = with_sql_columns(
        model.prepared(requests), probabilite=model.risk(), strongest=model.strongest()
    )
    explained_df = with_reasons(
        with_sql_columns(
            scored_df,
            **{
                name: model.spelling(name, f"written_{name}")
                for name in CATEGORY_INPUTS
            },
        )
    )
    response_exprs = {
        "probabilite": "probabilite",
        "tranche_risque": economics.risk_band("probabilite"),
        "gain_eur": economics.gain("probabilite", VALUE),
        "reasons": "reasons",
        "motif": "motif",
        "modele": literal(model.version_modele),
    }
    masked_exprs = (
        f"IF(rejection IS NULL, {sql}, NULL) AS {name}"
        for name, sql in response_exprs.items()
    )
    return explained_df.selectExpr(
        "request_id",
        ID,
        "rejection IS NULL AS accepted",
        *masked_exprs,
        "rejection",
        *keep,
    )


def _parse_requests(requests: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Parse each JSON body, keeping the JSON text of fields so that quotes distinguish strings from other types.

    Most bodies parse directly into ``plain_numbers``. Only the rest are re-parsed to extract ``number_texts``.
    """

    def numeric_fields_expr(parsed_col: str) -> str:
        return f"array({', '.join(f'get({parsed_col}.items, 0).{name}' for name in _NUMERIC_FIELDS)})"

    def last_parse_expr(suffix: str, index: int = 0) -> str:
        return f"IF(again IS NULL, get(plain.items, {index}){suffix}, get(again.items, {index}){suffix})"

    has_overflow = f"arrays_overlap({numeric_fields_expr('plain')}, array(double('inf'), double('-inf')))"
    parsed_df = with_sql_columns(
        requests, plain=_from_json_expr("double"), seal="xxhash64(corps)"
    )
    reparsed_df = with_sql_columns(
        parsed_df,
        again=f"IF(plain._broken IS NOT NULL OR {has_overflow}, {_from_json_expr('variant')}, NULL)",
    )

    category_exprs = [last_parse_expr(f".{name}") for name in CATEGORY_INPUTS]
    is_well_formed = (
        f"again._broken IS NULL AND {last_parse_expr('._seal', 1)} <=> seal"
    )
    to_json_lambda = "field -> IF(is_variant_null(field), NULL, to_json(field))"
    return reparsed_df.selectExpr(
        *passthrough_cols,
        f"{last_parse_expr(' IS NOT NULL')} AND {is_well_formed} AS is_object",
        f"transform(array({', '.join(category_exprs)}), {to_json_lambda}) AS category_texts",
        f"{cells.parse_cell_array([f'string({field})' for field in category_exprs], 'text')} AS spellings",
        f"{numeric_fields_expr('plain')} AS plain_numbers",
        f"IF(again IS NULL, NULL, transform({numeric_fields_expr('again')}, {to_json_lambda})) AS number_texts",
    )


def _from_json_expr(number_type: str) -> str:
    """Build a ``from_json`` expression that parses the body and a checksum sentinel as two ``items``.

    Spark's parser ignores trailing content after a complete value, so the body is well formed only if the second
    item holds the body's hash.
    """
    fields = [
        *(f"{name}: variant" for name in CATEGORY_INPUTS),
        *(f"{name}: {number_type}" for name in _NUMERIC_FIELDS),
    ]
    schema = f"items array<struct<{', '.join(fields)}, _seal: bigint>>, _broken string"
    wrapped_body = (
        """concat('{"items":[', corps, ',{"_seal":', xxhash64(corps), '}]}')"""
    )
    return f"from_json({wrapped_body}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _rejection_reason_expr() -> str:
    """Build an expression for the first validation error of a parsed request whose numbers are already cast."""
    integer_flags = array_of(
        COLUMN_KINDS[name] == "integer" for name in _NUMERIC_FIELDS
    )
    is_not_string = """json -> NOT startswith(json, '"')"""
    is_invalid_number = f"(value, place) -> nvl2(value, {integer_flags}[place] AND value <> rint(value), isnotnull(number_texts[place]))"
    type_error_flags = f"concat(transform(category_texts, {is_not_string}), transform(numbers, {is_invalid_number}))"
    error_messages = array_of(
        f"{name} is wrongly typed" for name in (*CATEGORY_INPUTS, *_NUMERIC_FIELDS)
    )
    return f"""coalesce(
        IF(is_object, NULL, 'the body is not a JSON object'),
        get({error_messages}, int(array_position({type_error_flags}, true)) - 1),
        IF(numbers[{_NUMERIC_FIELDS.index(VALUE)}] IS NULL, '{VALUE} is required', NULL))"""
