$customer_summary
