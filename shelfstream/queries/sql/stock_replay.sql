SELECT * FROM final_stock
