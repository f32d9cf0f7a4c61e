-- uses: client_spend
SELECT spend_rank::INT AS spend_rank, client_id, stays, total_cost FROM client_spend WHERE spend_rank <= 10
