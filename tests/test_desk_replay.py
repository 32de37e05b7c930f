"""Test the support desk replay against a sequential priority queue simulation."""

import random

from tests.support import at_hour, day, frame, make_ticket, collect_sorted
from tierwise import STANDARD_RULES
from tierwise.reports.desk_replay import priority_desk_replay
from tierwise.sources import schemas


def simulate_priority_queue(tickets, priority_fn):
    """Return answered tickets' reply times when each slot serves the top-priority waiting ticket."""
    pending = [t for t in tickets if t["reply_times"]]
    reply_time_by_id = {}
    for slot, realm in sorted((t["reply_times"][0], t["realm_code"]) for t in pending):
        waiting = [
            t for t in pending if t["realm_code"] == realm and t["opened_at"] <= slot
        ]
        next_ticket = min(
            waiting, key=lambda t: (-priority_fn(t), t["opened_at"], t["ticket_id"])
        )
        pending.remove(next_ticket)
        reply_time_by_id[next_ticket["ticket_id"]] = slot
    return reply_time_by_id


def test_replay_matches_priority_queue_simulation(spark, many_tasks):
    rng, rows = random.Random(0), []
    for _ in range(400):
        hour = rng.randrange(150)
        replies = (
            [at_hour(hour + rng.choice([0, 1, 2.0001, 9]))]
            if rng.random() < 0.9
            else []
        )
        realm = rng.choice(["EU", "EU", "NA"])
        rows.append(
            make_ticket(
                rng.randrange(6), at_hour(hour), reply_times=replies, realm_code=realm
            )
        )
    standings = [
        (level, realm, day(-1), 0.5, label)
        for level, label in enumerate(STANDARD_RULES.labels)
        for realm in ("EU", "NA")
    ]
    tier_replies = simulate_priority_queue(rows, lambda t: t["spa_key"])
    fifo_replies = simulate_priority_queue(rows, lambda t: 0)
    seconds_gained = {
        key: int((fifo_replies[key] - tier_replies[key]).total_seconds())
        for key in tier_replies
    }
    input_dfs = frame(spark, rows * 2, schemas.TICKETS), frame(
        spark, standings, schemas.STANDINGS
    )

    replay = priority_desk_replay(*input_dfs, STANDARD_RULES)

    assert collect_sorted(
        replay, "ticket_id", "tier_reply_at", "fifo_reply_at", "seconds_gained"
    ) == [
        (key, tier_replies.get(key), fifo_replies.get(key), seconds_gained.get(key))
        for key in (row["ticket_id"] for row in rows)
    ]
    assert min(seconds_gained.values()) < 0 < max(seconds_gained.values())
