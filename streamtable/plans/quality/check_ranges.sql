SELECT msg_partition, msg_offset, rule_name, bad_value
FROM (
    SELECT msg_partition, msg_offset,
           if(regexp_full_match(post_code, '0[0-9]{4}'), post_code, NULL) AS post_code_range,
           if(regexp_full_match(phone, '\+33[0-589][0-9]{8}'), phone, NULL) AS phone_range,
           if(gender NOT IN ('male', 'female'), gender, NULL) AS gender_allowed,
           if(length(first_name) > 255, first_name, NULL) AS first_name_length,
           if(length(last_name) > 255, last_name, NULL) AS last_name_length,
           if(length(email) > 255, email, NULL) AS email_length,
           if(length(phone) > 20, phone, NULL) AS phone_length
    FROM stored_users
) UNPIVOT (bad_value FOR rule_name IN (
    post_code_range, phone_range, gender_allowed, first_name_length, last_name_length,
    email_length, phone_length))
