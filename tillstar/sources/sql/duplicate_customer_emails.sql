-- Raw customer accounts sharing an e-mail once case and outer white space are ignored.
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key,
  count(*) AS customers, min(customer_id) AS first_customer_id,
  count(*) > count(DISTINCT email) AS exact_repeat
FROM customer_accounts
WHERE email IS NOT NULL
GROUP BY email_key
HAVING count(*) >= 2
