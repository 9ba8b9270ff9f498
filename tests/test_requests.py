"""Test request validation and scoring. The invalid request bodies are synthetic."""

import json

import pytest

from holdfast.operators import requests
from holdfast.operators.frames import create_local_df
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import VALUE
from tests.support import collect_by_key, to_pandas

NOT_JSON_OBJECT_ERROR = "the body is not a JSON object"


def make_request_body(**fields):
    return json.dumps({VALUE: 1000} | fields)


REJECTION_CASES = {
    make_request_body(): None,
    make_request_body(
        csat="4", heures_usage_30j="12.5", nb_integrations=3.0, secteur=None, other=[{}]
    ): None,
    '{"valeur_vie_client_eur": 1e3}': None,
    '{"note": 1, "note": 2, "valeur_vie_client_eur": 5}': None,
    '{"valeur_vie_client_eur": NaN}': NOT_JSON_OBJECT_ERROR,
    '{"valeur_vie_client_eur": 1e999}': f"{VALUE} is wrongly typed",
    None: NOT_JSON_OBJECT_ERROR,
    "": NOT_JSON_OBJECT_ERROR,
    "null": NOT_JSON_OBJECT_ERROR,
    f"[{make_request_body()}]": NOT_JSON_OBJECT_ERROR,
    make_request_body()[:-1]: NOT_JSON_OBJECT_ERROR,
    make_request_body() + " x": NOT_JSON_OBJECT_ERROR,
    make_request_body() + ',{"_seal":1}]}': NOT_JSON_OBJECT_ERROR,
    make_request_body() + ',"extra":1': NOT_JSON_OBJECT_ERROR,
    "{'valeur_vie_client_eur': 1}": NOT_JSON_OBJECT_ERROR,
    "{}": f"{VALUE} is required",
    make_request_body(**{VALUE: None}): f"{VALUE} is required",
    make_request_body(heures_usage_30j="12,5"): "heures_usage_30j is wrongly typed",
    make_request_body(heures_usage_30j="1e3"): "heures_usage_30j is wrongly typed",
    make_request_body(csat=3.5): "csat is wrongly typed",
    make_request_body(csat=True): "csat is wrongly typed",
    make_request_body(secteur=7): "secteur is wrongly typed",
    make_request_body(plan=["Équipe"]): "plan is wrongly typed",
}


@pytest.fixture(scope="module")
def portfolio(spark, small_tables):
    return Portfolio(spark, small_tables, month="2026-02")


def test_requests_are_accepted_or_rejected_with_reason(spark, portfolio):
    requests_df = create_local_df(
        spark,
        [(0, body, body) for body in REJECTION_CASES],
        "request_id int, client_id string, corps string",
    )
    responses = collect_by_key(
        requests.score_validated_requests(
            requests.validate_requests(requests_df, portfolio.prices), portfolio.model()
        )
    )
    assert {
        body: response["rejection"] for body, response in responses.items()
    } == REJECTION_CASES
    for response in responses.values():
        populated = {
            response[name] is not None
            for name in ("probabilite", "tranche_risque", "gain_eur", "motif", "modele")
        }
        assert populated == {response["accepted"]} == {response["rejection"] is None}


def test_filtering_accepted_requests_adds_no_json_parsing(
    spark, small_tables, monkeypatch, capsys
):
    def explain_and_materialise(df):
        df.explain("formatted")
        return original_materialise(df)

    original_materialise = requests.materialise
    prices = Portfolio(spark, small_tables).prices
    requests_df = original_materialise(
        create_local_df(spark, enumerate(REJECTION_CASES), "number int, corps string")
    )
    monkeypatch.setattr(requests, "materialise", explain_and_materialise)
    accepted_df = requests.get_accepted_inputs(requests_df, prices, ["number"])
    assert capsys.readouterr().out.count("from_json(") == 2
    assert sorted(to_pandas(accepted_df).number) == [
        i for i, reason in enumerate(REJECTION_CASES.values()) if reason is None
    ]
