-- Monthly tips, gratuities and sales per employee.
SELECT employee_id, date_trunc('month', businessDate)::DATE AS month,
       coalesce(sum(declaredCashTips), 0) AS declared_cash_tips, coalesce(sum(nonCashTips), 0) AS non_cash_tips,
       coalesce(sum(tipsWithheld), 0) AS tips_withheld, coalesce(sum(cashSales), 0) AS cash_sales,
       coalesce(sum(nonCashSales), 0) AS non_cash_sales,
       coalesce(sum(cashGratuityServiceCharges), 0) + coalesce(sum(nonCashGratuityServiceCharges), 0) AS gratuities
FROM ({current_labour}) GROUP BY ALL
