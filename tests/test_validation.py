"""Request validation on hand-made request bodies (all made up for the test)."""

from harbormaster.operators.validation import error_summary, validate_encoded, validate_raw

GOOD = '{"Pclass":2,"Sex":0,"Age":64.5,"SibSp":4,"Parch":3,"Fare":19.75,"Embarked":1}'


def _requests(spark, payloads, endpoint="predict_encoded"):
    rows = [(i, endpoint, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "request_id bigint, endpoint string, payload string")


def test_encoded_accepts_lenient_numbers(spark):
    payloads = [
        GOOD,
        '  {"Pclass":"1","Sex":true,"Age":"73.25","SibSp":6.0,"Parch":false,"Fare":412,"Embarked":"2","x":"long"}  ',
        '{"Embarked":2,"Fare":1e1,"Parch":1,"SibSp":2,"Age":1,"Sex":0,"Pclass":1.0}',
    ]
    out = {r["request_id"]: r for r in validate_encoded(_requests(spark, payloads)).collect()}
    assert all(r["valid"] and r["errors"] == [] for r in out.values())
    assert out[1]["Pclass"] == 1 and out[1]["Sex"] == 1 and out[1]["Parch"] == 0 and out[1]["Age"] == 73.25
    assert out[2]["Pclass"] == 1 and out[2]["Fare"] == 10.0


def test_encoded_rejects_in_field_order(spark):
    payloads = [
        '{"Pclass":3.5,"Sex":"male","Age":null,"SibSp":0,"Parch":0,"Fare":88.5}',
        '{"Pclass":1,"Sex":0,"Age":81,"SibSp":5,"Parch":4,"Fare":"abc","Embarked":2',
        "[]",
        '"just text"',
        "",
        '{"Pclass":[2],"Sex":0,"Age":81,"SibSp":5,"Parch":4,"Fare":612,"Embarked":{"a":1}}',
    ]
    out = {r["request_id"]: r for r in validate_encoded(_requests(spark, payloads)).collect()}
    assert out[0]["errors"] == ["Pclass", "Sex", "Age", "Embarked"]
    assert out[0]["valid"] is False and out[0]["Pclass"] is None and out[0]["SibSp"] is None
    for i in (1, 2, 3, 4):
        assert out[i]["errors"] == ["body"]
    assert out[5]["errors"] == ["Pclass", "Embarked"]


def test_raw_requires_text_for_sex_and_port(spark):
    payloads = [
        '{"Pclass":3,"Sex":"male ","Age":57,"SibSp":0,"Parch":5,"Fare":88.5,"Embarked":""}',
        '{"Pclass":3,"Sex":1,"Age":57,"SibSp":0,"Parch":5,"Fare":88.5,"Embarked":null}',
        '{"Pclass":3,"Sex":"caf\\u00e9","Age":57,"SibSp":0,"Parch":5,"Fare":88.5,"Embarked":"S"}',
    ]
    out = {r["request_id"]: r for r in validate_raw(_requests(spark, payloads, "predict_raw")).collect()}
    assert out[0]["valid"] and out[0]["Sex"] == "male " and out[0]["Embarked"] == ""
    assert out[1]["errors"] == ["Sex", "Embarked"]
    assert out[2]["Sex"] == "café"


def test_error_summary_counts_every_request(spark):
    enc = [(0, "predict_encoded", GOOD), (1, "predict_encoded", "{}"), (2, "predict_encoded", "oops")]
    raw = [(3, "predict_raw", GOOD)]
    df = spark.createDataFrame(enc + raw, "request_id bigint, endpoint string, payload string")
    rows = {(r["endpoint"], r["field"]): r for r in error_summary(df).collect()}
    assert rows[("predict_encoded", "body")]["n_failed"] == 1
    assert rows[("predict_encoded", "Pclass")]["n_failed"] == 1
    assert rows[("predict_encoded", "Pclass")]["n_requests"] == 3
    assert rows[("predict_raw", "Sex")]["share"] == 1.0


def test_only_one_json_value_counts(spark):
    payloads = [GOOD + " xyz", GOOD + GOOD, GOOD[:-1] + ',"x":1,"x":2}', GOOD.replace('"Pclass":2', '"Pclass":"2\\n"'), GOOD + "\n"]
    out = {r["request_id"]: r["errors"] for r in validate_encoded(_requests(spark, payloads)).collect()}
    assert out == {0: ["body"], 1: ["body"], 2: [], 3: ["Pclass"], 4: []}
