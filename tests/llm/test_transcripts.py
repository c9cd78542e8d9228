"""Transcript parsing on made-up chats."""

from civiclake.llm.transcripts import format_chats, learn_roles

CHAT = "System: be brief\nUser: what is up?\nAssistant: not much\nand more\nUser: fine"


def test_roles_and_rendering(spark):
    known = spark.createDataFrame([(CHAT, ["system", "user", "assistant", "assistant", "user"])] * 20 + [(None, None)], "transcript string, roles array<string>")
    texts = [CHAT, "Anna: where is it?\nBen: over there, I think\nthat is all", None, "", "hello?"]
    got = {r[0]: r for r in format_chats(spark.createDataFrame(list(enumerate(texts)), "conv_id long, transcript string"), learn_roles(known)).collect()}
    assert [(m["role"], m["text"]) for m in got[0]["messages"]] == [
        ("system", "be brief"), ("user", "what is up?"), ("assistant", "not much\nand more"), ("user", "fine")]
    assert got[0]["chat"].startswith("<|system|>\nbe brief\n<|end|>\n<|user|>\n")
    assert len(got[1]["messages"]) == 2 and got[2]["messages"] == [] and got[3]["chat"] == "" and len(got[4]["messages"]) == 1


def test_text_before_a_colon_stays(spark):
    """Links, results and code are text, also where speakers have markers; names that take turns are markers."""
    known = spark.createDataFrame([(CHAT, ["system", "user", "assistant", "assistant", "user"])] * 20, "transcript string, roles array<string>")
    answer = "see https://a.example/c\nResult: 5\n\n    if x:\n        y = {1: 2}\nResult: 6"
    texts = [f"User: how?\nAssistant: {answer}\n\nUser: thanks", "https://a.example/c", "Ann Lee: one\nBo: two\nAnn Lee: three\nBo: four", "Result: 5\nResult: 6"]
    table = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "conv_id long, transcript string").selectExpr("*", "1 AS messages", "2 AS chat")
    rows = format_chats(table, learn_roles(known)).collect()
    assert len(rows) == 5
    got = {r["conv_id"]: [m["text"] for m in r["messages"]] for r in rows}
    assert got[0] == ["how?", answer, "thanks"] and got[1] == [texts[1]] and got[2] == ["one", "two", "three", "four"]
    assert "\n".join(got[3]) == texts[3]
    assert format_chats(table.limit(0), learn_roles(known.limit(0))).count() == 0


def test_folds_leave_themselves_out(spark):
    rows = [("x", ["assistant"], 0), ("x", ["user"], 1)] * 50
    models = learn_roles(spark.createDataFrame(rows, "transcript string, roles array<string>, fold int"), 2)
    assert [m.messages("x")[0]["role"] for m in models] == ["user", "assistant"]
