SELECT customer_state, customer_count FROM {{state_means_and_counts}}
