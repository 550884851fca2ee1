SELECT user_id, group_id, group_size, shared_roles FROM grouped_accounts
