from lapledger.cli import main

main()
