from crease.llm.preferences import format_preferences, training_records

COLUMNS = "pair_id long, side string, turn long, role string, text string, part string"


def rows(pair, side, *turns):
    return [(pair, side, i, role, text, "extra") for i, (role, text) in enumerate(turns)]


def test_shared_prompt_and_masked_completions(spark):
    # The turns are made up for the test.
    start = [("system", "Be kind."), ("user", "Hi")]
    data = rows(1, "chosen", *start, ("assistant", "Hello!"), ("user", "Bye"), ("assistant", None))
    data += rows(1, "rejected", *start, ("assistant", "What?")) * 2
    data += rows(2, "chosen", *start) + rows(2, "rejected", *start)
    data += rows(3, "rejected", (None, "a"), ("assistant", "b")) + rows(4, "other", ("user", "x"))
    segments = format_preferences(spark.createDataFrame(data, COLUMNS), "<{role}>", "|")
    got = {r.pair_id: r for r in training_records(segments).collect()}
    prompt = "<system>Be kind.|<user>Hi|"
    assert (got[1].prompt, got[1].chosen, got[1].rejected) == (prompt, "<assistant>Hello!|<user>Bye|<assistant>|", "<assistant>What?|")
    assert [got[1].chosen[s:e] for s, e in got[1].chosen_learned] == ["Hello!|", "|"]
    assert [got[1].rejected[s:e] for s, e in got[1].rejected_learned] == ["What?|"]
    assert (got[2].prompt, got[2].chosen, got[2].rejected_learned) == (prompt, "", [])
    assert (got[3].prompt, got[3].rejected) == ("", "<>a|<assistant>b|") and set(got) == {1, 2, 3}


def test_null_turns_come_last_and_no_rows(spark):
    data = [(1, "chosen", None, "user", "z", ""), (1, "rejected", None, "user", "z", ""), (1, "chosen", 5, "user", "a", ""), (1, "rejected", 5, "user", "a", "")]
    df = spark.createDataFrame(data, COLUMNS)
    assert training_records(format_preferences(df, "{role}:", ",")).first().prompt == "user:a,user:z,"
    assert format_preferences(df.limit(0)).count() == 0
