SELECT spa_key, realm_code, day_id, line_id, received_at, COLUMNS('^days_since_|_[0-9]+d|_total')
FROM ${last_feed_lines} WHERE op = 'U'
