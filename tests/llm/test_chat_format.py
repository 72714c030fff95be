"""Formatted turns join to the template's own output, however long the conversation is."""

from trafficscope.llm import chat_format as c


def system_last(turns):
    """Repeats the first turn's text in the latest user turn, as some templates do with the system text."""
    last = max((i for i, (role, _) in enumerate(turns) if role == "user"), default=-1)
    return "".join(f"[{role}]{turns[0][1] + '/' if i == last else ''}{text}\n" for i, (role, text) in enumerate(turns))


def first_text_in_users(turns):
    """Repeats the first turn's text in every user turn."""
    return "".join(f"[{role}]{turns[0][1] + '/' if role == 'user' else ''}{text}\n" for role, text in turns)


# All turns are made up for the test.
TURNS = [("system", "be brief"), *((("user", "assistant")[i % 2], f"turn {i}") for i in range(70))]


def formatted(spark, template):
    rows = [(1, i, role, text) for i, (role, text) in enumerate(TURNS)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    return c.format_turns(turns, template).orderBy("position").collect()


def test_late_turns_see_the_start_of_the_conversation(spark):
    rows = formatted(spark, first_text_in_users)
    assert "".join(r["output"] for r in rows) == first_text_in_users(TURNS)
    assert [r["output"][r["text_start"]:r["text_end"]] for r in rows[1:]] == [text for _, text in TURNS[1:]]
    assert not any(r["rewrites"] for r in rows)


def test_late_rewrites_are_found(spark):
    # Each user turn but the first takes the system text away from the one before.
    expected = [role == "user" and i > 1 for i, (role, _) in enumerate(TURNS)]
    assert [r["rewrites"] for r in formatted(spark, system_last)] == expected


def test_marked_turns_are_rendered_after_their_whole_prefix(spark, tmp_path):
    seen = tmp_path / "lengths"

    def watched(turns):
        with open(seen, "a") as log:
            log.write(f"{len(turns)}\n")
        return c.marked_template(turns)

    watched.__dict__.update(c.marked_template.__dict__)
    rows = formatted(spark, watched)
    assert "".join(r["output"] for r in rows) == c.marked_template(TURNS)
    assert {int(n) for n in seen.read_text().split()} == set(range(1, len(TURNS) + 1))


def test_turns_rendered_alone_join_to_the_whole_output(spark):
    rows = formatted(spark, c.marked_template)
    assert "".join(r["output"] for r in rows) == c.marked_template(TURNS)
    assert [c.unescape(r["output"][r["text_start"]:r["text_end"]]) for r in rows] == [text for _, text in TURNS]


def test_a_template_declared_to_treat_turns_alone_gives_the_same(spark):
    alone = c.each_turn_alone(lambda turns: c.marked_template(turns))
    assert formatted(spark, alone) == formatted(spark, c.marked_template)
