SELECT ticket_id, spa_key, realm_code, opened_at, tier_day, score_overall, priority_class
FROM ${classed_tickets}
