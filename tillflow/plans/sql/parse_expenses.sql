SELECT * FROM expense_messages
