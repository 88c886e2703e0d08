SELECT msg_partition, msg_offset, email, u.post_code, p.post_code IS NOT NULL AS matched,
       city, region_name, population
FROM stored_users u LEFT JOIN post_codes p ON p.post_code = u.post_code
