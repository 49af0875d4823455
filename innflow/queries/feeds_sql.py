"""DuckDB reference SQL for the outbound feed queries."""

from innflow.queries.shared_sql import (
    NOW_SECONDS,
    RECORDS_CTE,
    is_contactable,
    epoch_to_date,
    field,
)

# Defines the `messages` CTE: one row per contactable sign-up.
MESSAGES_CTE = f"""
messages AS (
    SELECT fill_id, epoch_time, lower(email) AS email, lower(trim(first_name, ' ')) AS first_name,
        lower(trim(last_name, ' ')) AS last_name,
        if(marketing_optin_2 = '1', 'True', 'False') AS opt_in,
        strftime(timezone('America/New_York', to_timestamp(epoch_time)), '%Y-%m-%d %H:%M')
            AS submission_date,
        md5(lower(email))::UUID::VARCHAR AS message_uuid
    FROM signup_forms WHERE {is_contactable("email")}
)"""

_CONSENT_EXPR = """CASE WHEN lower(trim(marketing_consent, ' ')) IN ('true', 'yes', '1') THEN '1'
    WHEN lower(trim(marketing_consent, ' ')) IN ('false', 'no', '0') THEN '0' END"""

_IS_NORTH_AMERICAN = "length(phone_number) = 12 AND starts_with(phone_number, '+1')"

# Defines the `audience` CTE: quiz submissions eligible for SMS subscription.
AUDIENCE_CTE = f"""
audience AS (
    SELECT *, phone_number AS x_value, lower(email) AS other_x_value, {_CONSENT_EXPR} AS consent
    FROM quiz_forms WHERE {is_contactable("email")} AND {_IS_NORTH_AMERICAN} AND sms_opt_in = '1'
)"""

_IS_LATEST = """
    row_number() OVER (PARTITION BY x_value ORDER BY epoch_time DESC, other_x_value) = 1"""

EMAIL_FEED = f"""
WITH {MESSAGES_CTE}
SELECT row_number() OVER (ORDER BY epoch_time DESC, fill_id) AS position, fill_id, email,
    first_name, last_name, opt_in, submission_date, email AS message_key, message_uuid
FROM messages WHERE epoch_time >= {NOW_SECONDS} - 300 AND epoch_time < {NOW_SECONDS}
"""

EMAIL_MESSAGE_PAYLOADS = f"""
WITH {MESSAGES_CTE}
SELECT fill_id, email AS message_key, json_object(
    'definitionKey', 'welcome_v1',
    'recipient', json_object('contactKey', email, 'to', email, 'attributes', json_object(
        'FirstName', first_name, 'LastName', last_name, 'SubscriberKey', email,
        'EmailAddress', email, 'OptIN', opt_in, 'SubmissionDate', submission_date,
        'BrandName', 'Velune', 'MID', '1', 'ConsentLanguage', 'Agreed', 'CampaignName', 'welcome'
    ))
)::VARCHAR AS payload
FROM messages
"""

EMAIL_POLLING_GAPS = f"""
WITH fills AS (
    SELECT DISTINCT fill_id, lower(email) AS address, {epoch_to_date("epoch_time")} AS fill_day,
        epoch_us(received_at) >= (floor(epoch_time / 300)::BIGINT + 1) * 300000000 AS missed
    FROM signup_forms WHERE {is_contactable("email")}
)
SELECT fill_day, count(*) AS fill_count, count(*) FILTER (missed) AS missed_count,
    missed_count / fill_count AS missed_share,
    count(DISTINCT address) - count(DISTINCT address) FILTER (NOT missed) AS unreached_addresses
FROM fills GROUP BY fill_day
"""

SMS_FEED = f"""
WITH {AUDIENCE_CTE},
first_run AS (
    FROM audience WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' QUALIFY {_IS_LATEST}
),
second_run AS (
    FROM (FROM audience QUALIFY {_IS_LATEST}) newest WHERE NOT EXISTS (
        FROM first_run sent
        WHERE sent.x_value = newest.x_value AND sent.epoch_time >= newest.epoch_time
    )
)
SELECT run_no, 'phone' AS x_key, x_value, other_x_value, epoch_time,
    (row_number() OVER (PARTITION BY run_no ORDER BY epoch_time DESC, x_value) - 1) // 50
        AS batch_no
FROM (SELECT 1 AS run_no, * FROM first_run UNION ALL SELECT 2, * FROM second_run)
"""

SMS_FEED_RESEND_ALL = f"""
WITH {AUDIENCE_CTE},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY epoch_time DESC, x_value, other_x_value) AS position
    FROM (SELECT DISTINCT x_value, other_x_value, consent, epoch_time FROM audience)
)
SELECT position, (position - 1) // 50 AS batch_no, x_value, other_x_value, epoch_time,
    position = min(position) OVER (PARTITION BY x_value) AS recorded
FROM numbered
"""

SMS_SUBSCRIPTION_PAYLOADS = f"""
WITH {AUDIENCE_CTE},
profiles AS (
    SELECT row_number() OVER (ORDER BY epoch_time DESC, x_value) - 1 AS place, json_object(
        'type', 'profile', 'id', '', 'attributes', json_object(
            'email', other_x_value, 'phone_number', x_value, 'subscriptions',
            json_object('sms', json_object('marketing', json_object('consent', 'SUBSCRIBED')))
        )
    ) AS profile
    FROM (FROM audience QUALIFY {_IS_LATEST})
)
SELECT place // 50 AS batch_no, count(*)::INT AS profile_count, json_object('data', json_object(
    'type', 'bulk-subscribe',
    'attributes', json_object(
        'custom_source', 'quiz', 'profiles', json_object('data', list(profile ORDER BY place))
    ),
    'relationships',
    json_object('list', json_object('data', json_object('type', 'list', 'id', 'list-1')))
))::VARCHAR AS payload
FROM profiles GROUP BY batch_no
"""

SMS_RECENT_AUDIENCE = f"""
WITH {AUDIENCE_CTE}
SELECT DISTINCT 'phone' AS x_key, x_value, other_x_value, epoch_time FROM audience
WHERE is_unsubscribed = 0 AND epoch_time >= {NOW_SECONDS} - 600 AND epoch_time < {NOW_SECONDS}
"""

DISTINCT_QUIZ_CONTACTS = f"""
SELECT DISTINCT lower(email) AS email, if({_IS_NORTH_AMERICAN}, phone_number, '') AS phone,
    {_CONSENT_EXPR} AS email_consent_flag, sms_opt_in AS sms_consent_flag, epoch_time
FROM quiz_forms WHERE {is_contactable("email")}
"""

LATEST_CONSENT = f"""
WITH statements AS (
    SELECT lower(email) AS address, epoch_time AS stated, min(flag) AS flag FROM (
        SELECT email, epoch_time, if(marketing_optin_2 = '1', '1', '0') AS flag FROM signup_forms
        UNION ALL SELECT email, epoch_time, {_CONSENT_EXPR} FROM quiz_forms
    )
    WHERE {is_contactable("email")} AND flag IS NOT NULL GROUP BY ALL
)
SELECT address AS email, arg_max(flag, stated) AS consent_flag, max(stated) AS epoch_time,
    count(*) FILTER (flag <> earlier) AS change_count
FROM (SELECT *, lag(flag) OVER (PARTITION BY address ORDER BY stated) AS earlier FROM statements)
GROUP BY address
"""

DELIVER_RAW_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT response_id, position::INT AS position, lower(entity) AS target_table,
    branch_code AS internal_property_code, {field("Id")} AS id
FROM records WHERE branch_code IN (SELECT internal_property_code FROM branches)
"""
