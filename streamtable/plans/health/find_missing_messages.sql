SELECT msg_partition, msg_offset, msg_timestamp,
       if(msg_offset < (SELECT max(w.msg_offset) FROM user_writes w
                        WHERE w.msg_partition = m.msg_partition), 'lost', 'pending') AS reason
FROM user_messages m ANTI JOIN user_writes USING (msg_partition, msg_offset)
