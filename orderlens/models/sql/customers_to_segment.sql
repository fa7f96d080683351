SELECT * EXCLUDE (r_score, f_score, m_score) FROM {{customer_rfm_scores}}
